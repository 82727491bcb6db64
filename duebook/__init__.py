"""Consumer-credit risk analytics on PySpark.

Each job is a function that takes a Spark session and a table source and returns a DataFrame. Jobs are registered in
``duebook.jobs`` and can be run from the command line with ``python -m duebook``.
"""

__version__ = "0.1.0"
