"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. The query must run in update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregation combines them map-side.
    In a stream, ``current_timestamp`` is the batch timestamp, even when the batch is retried, so a row is new if and
    only if its minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
