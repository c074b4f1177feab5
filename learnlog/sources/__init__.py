"""Readers and writers for answer logs, content logs, catalogs and model outputs."""
