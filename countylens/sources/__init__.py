"""Readers for stored tables, delimited files, ZIP archives and catalog pages."""
