"""Star builders, reports, data-quality checks, merges and warehouse jobs."""
