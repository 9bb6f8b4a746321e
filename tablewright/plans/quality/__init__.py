"""Data quality checks on source data: initial loads, table sizes, nulls and duplicates."""
