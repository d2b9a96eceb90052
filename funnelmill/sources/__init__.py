"""Raw table schemas, and CSV extract ingestion and export."""
