"""Readers of the input tables: fixed schemas, the catalog notation, downloads and book files."""
