"""Readers for landed meter files: the upload catalogue, raw lines and plain CSV files."""
