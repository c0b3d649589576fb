"""Data lake jobs: bronze ingestion, silver and gold rebuilds, and archiving."""
