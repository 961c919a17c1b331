"""Table readers, ingestion and storage."""
