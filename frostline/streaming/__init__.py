"""Structured Streaming jobs: topic and CSV ingest, deduplication, live state and alerts.

Every job is exactly-once across restarts: file sinks commit through their own metadata log and
checkpoint, and stateful tables are written from ``foreachBatch`` into versioned tables whose
batch log makes a replayed micro-batch a no-op.
"""
