"""Output tables maintained incrementally with Structured Streaming.

Each table has three functions. ``open_<table>_table`` opens it for reading from any session.
``start_<table>_stream`` takes streaming DataFrames from any source and starts the query.
``stream_<table>`` is the job: it runs that query on the source tables, waits for it to catch up and returns the table.
When rerun with the same ``output`` folder, both resume from the checkpoint and count every row exactly once.

Rows can arrive days late and must still be counted, so there are no watermarks and state is kept on disk in RocksDB.
"""
