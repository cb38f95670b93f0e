"""Input sources: Parquet tables, CSV files and downloaded CSV text."""
