"""Reports on risk engine input signals: their values, data quality and predictive power for default."""
