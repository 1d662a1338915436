"""DataFrame-to-DataFrame operators: cleaning, enrichment, checks, keys."""
