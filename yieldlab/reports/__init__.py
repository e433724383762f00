"""Read-only reports on yield, data quality, chips and measurements."""
