"""Source table extracts and freshness checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from duebook.clock import RUN_TIME
from duebook.functions.dates import timestamp_ntz_literal
from duebook.operators.joins import union_by_name
from duebook.sources.warehouse import Source, Warehouse

# Event-time column of each table that receives new rows throughout the day.
EVENT_TIME_COLUMNS = {
    "credit_applications": "created_at",
    "credit_grants": "auth_at",
    "loan_orders": "created_at",
    "repayments": "created_at",
    "decision_log": "decided_at",
}


def source_table(
    spark: SparkSession, source: Source, *, table: str = "loan_orders"
) -> DataFrame:
    """Return a full source table as the jobs read it: validated and projected to its declared columns."""
    return Warehouse(spark, source)[table]


def source_freshness(
    spark: SparkSession, source: Source, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the lag between each event table's latest row and ``run_time``, to detect stalled feeds.

    Future-dated rows would mask a stall, so they are excluded from the lag and counted in ``future_rows``.
    """
    tables = Warehouse(spark, source)
    checked_at = timestamp_ntz_literal(run_time)
    table_stats = union_by_name(
        tables[table_name].agg(
            lit(table_name).alias("table_name"),
            F.max(when(col(time_col) <= checked_at, col(time_col))).alias("latest_at"),
            count_if(col(time_col) > checked_at).alias("future_rows"),
        )
        for table_name, time_col in EVENT_TIME_COLUMNS.items()
    )
    return table_stats.withColumns(
        {
            "checked_at": checked_at,
            "seconds_behind": (checked_at - col("latest_at")).cast("long"),
        }
    )
