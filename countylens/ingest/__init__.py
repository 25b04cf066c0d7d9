"""Ingest stage: load files from the landing zone into bronze tables."""
