"""Streaming aggregation of each customer's outstanding balance and days past due (DPD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from duebook.sources.merged import MergedTable
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "customer_exposure"

_EXPOSURE_COLUMNS = ("snapshot_date", "loan_rows", "dpd", "outstanding_cents")


def open_customer_exposure_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = "user_id long, snapshot_date date, loan_rows long, dpd int, outstanding_cents long, worst_dpd int"
    return MergedTable(spark, f"{folder}/{TABLE_NAME}", schema, _get_latest_exposure)


def start_customer_exposure_stream(
    snapshots: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Start the query that incrementally updates ``customer_exposure`` from a stream of snapshot rows.

    The output table is the only state: a streaming aggregation would have to keep state for every customer and day.
    """
    loans = (
        snapshots.filter(isnotnull("user_id"))
        .withColumns({"loan_rows": lit(1).cast("long"), "worst_dpd": col("dpd")})
        .select("user_id", *_EXPOSURE_COLUMNS, "worst_dpd")
    )
    table = open_customer_exposure_table(snapshots.sparkSession, folder)
    return StreamingTable(
        start(loans, table.merge, folder, TABLE_NAME, trigger_interval), table.read
    )


def stream_customer_exposure(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally compute each customer's balance and DPD on their latest snapshot date, and their worst-ever DPD."""
    folder = output_folder(spark, output)
    snapshots = open_source_stream(
        spark, source, "loan_snapshots", get_state_folder(folder, TABLE_NAME), batches
    )
    return start_customer_exposure_stream(snapshots, folder).caught_up()


def _get_latest_exposure(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates by day and keep each customer's latest day. The result can itself be merged again."""
    daily_exposure = parts.groupBy("user_id", "snapshot_date").agg(
        *[F.sum(name).alias(name) for name in ("loan_rows", "outstanding_cents")],
        *[F.max(name).alias(name) for name in ("dpd", "worst_dpd")],
    )
    latest_exposure = daily_exposure.groupBy("user_id").agg(
        F.max(struct(*_EXPOSURE_COLUMNS)).alias("day"),
        F.max("worst_dpd").alias("worst_dpd"),
    )
    return latest_exposure.select("user_id", "day.*", "worst_dpd")
