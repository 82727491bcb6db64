"""Reusable DataFrame transformations for the jobs.

``joins``, ``running``, ``ranking`` and ``graph`` are general-purpose and designed to handle data skew. The other
modules contain the lending business logic.
"""
