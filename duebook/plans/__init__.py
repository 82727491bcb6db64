"""Batch jobs, grouped by subject area.

A job takes a SparkSession, a ``Source`` and keyword parameters, and returns a DataFrame. Jobs that write tables also
take an ``output`` directory. Where a job's result can be expressed in plain SQL, the reference query is in
``<job>.sql`` next to its module, and the tests validate the job against it.
"""
