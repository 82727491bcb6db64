"""Loan product reports built from order-level data."""
