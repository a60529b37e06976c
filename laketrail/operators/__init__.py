"""DataFrame operators: cleaning, profiling, quality rules and row changes."""
