"""Accounting reports over the loaded tables."""
