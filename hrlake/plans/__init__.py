"""End-to-end jobs over a source folder: refreshes, reports, feed ingestion and history."""
