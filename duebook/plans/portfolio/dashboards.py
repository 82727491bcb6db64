"""Approximate dashboard metrics using sketches: one snapshot scan, shuffling a few kilobytes per task and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from duebook import codes
from duebook.functions.delinquency import is_active, has_reached_tier
from duebook.sources.warehouse import Source, Warehouse

_PERCENTILES = (50, 90, 99)


def approx_active_borrowers(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct active, overdue and ever-defaulted customers per snapshot date.

    Uses HyperLogLog sketches with ``2 ** precision`` registers; the default has a standard error of 0.8%.
    """

    def build_user_sketch(condition: Column) -> Column:
        return hll_sketch_agg(when(condition, col("user_id")), precision)

    conditions = {
        "active_users": is_active(),
        **{f"dpd{tier}_users": has_reached_tier(tier) for tier in codes.OVERDUE_TIERS},
    }
    sketches = (
        Warehouse(spark, source)["loan_snapshots"]
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("loan_rows"),
            *[
                build_user_sketch(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    # An unpartitioned window is safe here: the aggregate has one row per day.
    cumulative_sketch = hll_union_agg("dpd30_users").over(
        Window.orderBy("snapshot_date")
    )
    return sketches.withColumn("ever_dpd30_users", cumulative_sketch).select(
        "snapshot_date",
        "loan_rows",
        *[
            hll_sketch_estimate(name).alias(name)
            for name in (*conditions, "ever_dpd30_users")
        ],
    )


def approx_balance_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2_000
) -> DataFrame:
    """Estimate open loan balance percentiles per snapshot date and loan kind, within ``1 / accuracy`` rank error."""
    order_type = col("order_type")
    loan_kind = (
        when(order_type.isNull(), "unknown")
        .when(order_type == codes.SPECIAL_ORDER_TYPE, "special")
        .otherwise("standard")
    )
    balance_stats = (
        Warehouse(spark, source)["loan_snapshots"]
        .filter(is_active())
        .groupBy("snapshot_date", loan_kind.alias("loan_kind"))
        .agg(
            count("*").alias("loan_rows"),
            F.max("outstanding_cents").alias("max_cents"),
            percentile_approx(
                "outstanding_cents", [p / 100 for p in _PERCENTILES], accuracy
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        f"p{percentile}_cents": col("quantiles")[i]
        for i, percentile in enumerate(_PERCENTILES)
    }
    return balance_stats.withColumns(quantile_cols).drop("quantiles")
