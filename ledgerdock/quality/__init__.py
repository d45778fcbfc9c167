"""Data quality checks for incoming files and stored data. Checks report problems without modifying the data."""
