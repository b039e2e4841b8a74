"""Structured Streaming versions of the ingest jobs."""

from sparkrec.streaming.ingest import StreamTables, clean_table, movie_activity, quarantined, run_ingest

__all__ = ["StreamTables", "clean_table", "movie_activity", "quarantined", "run_ingest"]
