"""Readers for source tables and writers for output and intermediate tables."""
