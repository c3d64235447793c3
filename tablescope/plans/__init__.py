"""Composite analyses built from the operators: the column profile,
findings, chart recommendations, chart data for specs and ideas, batches of
logged UI requests and parsing of stored model replies."""
