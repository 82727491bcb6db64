"""Snapshot completeness checks. Each loan missing from a snapshot understates that day's balances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    least,
)

from duebook.operators.joins import union_by_name
from duebook.sources.warehouse import Source, Warehouse


def snapshot_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count the loans present in each daily snapshot and those missing because they are late, skipped or dropped.

    A late loan was booked by that day but first appears after it, a skipped one appears both before and after, and a
    dropped one never appears again. Each loan is aggregated to three dates, avoiding a join between loans and days.
    """
    snapshots_df = Warehouse(spark, source)["loan_snapshots"]
    loan_lifecycles_df = snapshots_df.groupBy("order_id").agg(
        least(F.min("booked_on"), F.min("snapshot_date")).alias("booked"),
        F.min("snapshot_date").alias("appeared"),
        date_add(F.max("snapshot_date"), 1).alias("gone"),
    )
    stages = ["booked", "appeared", "gone"]
    loan_counts_df = snapshots_df.groupBy("snapshot_date").agg(
        count_distinct("order_id").alias("loans")
    )
    daily_counts_df = (
        union_by_name(
            [
                loan_counts_df,
                loan_lifecycles_df.unpivot([], stages, "stage", "snapshot_date"),
            ]
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("loans").alias("loans"),
            *[count_if(col("stage") == stage).alias(stage) for stage in stages]
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_df = daily_counts_df.withColumns(
        {stage: F.sum(stage).over(Window.orderBy("snapshot_date")) for stage in stages}
    )
    return cumulative_df.filter(isnotnull("loans")).select(
        "snapshot_date",
        "loans",
        (col("booked") - col("appeared")).alias("late_loans"),
        (col("appeared") - col("gone") - col("loans")).alias("skipped_loans"),
        col("gone").alias("dropped_loans"),
    )
