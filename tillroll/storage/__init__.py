"""Output storage: Parquet tables, keyed upsert tables, CSV files and shared scratch space."""
