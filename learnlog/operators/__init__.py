"""DataFrame -> DataFrame operators over answer logs and model outputs."""
