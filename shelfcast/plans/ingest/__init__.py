"""Jobs that ingest downloaded CSV files into typed tables."""
