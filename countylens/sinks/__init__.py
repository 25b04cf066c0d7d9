"""Sinks for catalog tables and their bronze, silver and gold databases."""
