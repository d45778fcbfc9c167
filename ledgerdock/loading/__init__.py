"""Batch loading: ingest delivered files, update target tables and write audit rows."""
