"""DataFrame-to-DataFrame operators of the analysis, grouped by stage."""
