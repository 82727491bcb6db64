"""Routine extracts: short listings and aggregates for report drill-downs and downstream systems.

Unless documented otherwise, extracts use the source rows as is, including duplicates and test accounts.
"""
