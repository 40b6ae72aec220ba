"""DataFrame operators: extract, catalogue, enrichment, merge, checks, summaries and diagnostics."""
