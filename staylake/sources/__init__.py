"""Data sources and sinks: the catalog, landed CSV files, the raw history, tables and results."""
