"""Batch jobs that move feed data into the warehouse: ingest, transform, load, backfill and refresh."""
