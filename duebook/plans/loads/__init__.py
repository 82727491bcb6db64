"""Jobs that load raw data into persisted tables."""
