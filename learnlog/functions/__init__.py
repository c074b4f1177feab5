"""Column expressions: id parsing, time conversion, clipping and binning."""
