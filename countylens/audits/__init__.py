"""Data quality audits: records dropped from the analysis, double counting, and potentially fraudulent loans."""
