"""Incremental jobs on Structured Streaming: file ingestion into bronze,
CSV loading with cross-file de-duplication, a continuously maintained
aggregate and batch-by-batch merges into a versioned table."""
