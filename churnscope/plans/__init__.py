"""End-to-end plans: the ETL that builds the processed table, refreshes, and the scheduled jobs."""
