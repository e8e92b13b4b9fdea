"""Data quality checks on source data: parse failures, duplicates, missing data and outliers."""
