"""Warehouse storage: Parquet tables, the audit trail and locks."""
