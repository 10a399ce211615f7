"""Table schemas, readers and writers (parquet, CSV, text, catalog tables)."""
