"""Column expressions that perform no I/O and work on both batch and streaming DataFrames."""
