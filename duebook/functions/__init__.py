"""Column expressions for money, dates, overdue tiers and decision payloads, using only Spark built-in functions."""
