"""Analyses of lending drivers at the county, industry and loan level."""
