"""Portfolio-level reports on exposure, delinquency and their trends over time."""
