"""Structured Streaming jobs: snapshot ingest, crawl progress, label counts and label compaction."""
