"""County data models, the feature table that joins them, and the steps that publish them in layers."""
