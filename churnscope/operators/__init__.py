"""DataFrame-to-DataFrame operators: quality checks, enrichment, reports, cohorts, history."""
