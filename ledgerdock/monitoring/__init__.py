"""Monitoring reports for delivery arrivals and load outcomes."""
