"""Table schemas and file ingestion jobs."""
