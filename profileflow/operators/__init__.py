"""DataFrame operators: id assignment, ingest, capture, gaps, deduplication, clustering."""
