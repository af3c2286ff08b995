"""Batch jobs that modify stored tables: load, sync, backfill, repair and publish."""
