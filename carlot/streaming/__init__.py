"""Restartable Structured Streaming versions of the cleaning, crawl and
ingest jobs."""
