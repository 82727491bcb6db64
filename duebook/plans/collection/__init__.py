"""Debt collection reports: overdue customers, delinquency duration and recovery."""
