"""Reports that flag customers and devices for fraud review."""
