"""Data quality checks for the assumptions that the reports make about their source tables."""
