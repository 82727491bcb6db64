"""Delinquency by customer segment, credit utilisation and organization. Each row counts distinct customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from duebook import codes
from duebook.functions.delinquency import is_active, tier_balances_cents, tier_counts
from duebook.functions.numbers import safe_divide
from duebook.operators.balances import get_defaulters, with_balance_status
from duebook.operators.customers import segment_users
from duebook.sources.schemas import ORG_LEVELS
from duebook.sources.warehouse import Source, Warehouse

# Inclusive upper bound of each utilisation band, as a percentage of the credit limit.
UTILISATION_BANDS = {"unused": 0, "low": 30, "medium": 70, "high": 100}


def segment_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer counts, balances and delinquency rates at or past each overdue tier, per segment."""
    tables = Warehouse(spark, source)
    user_segments = (
        segment_users(tables["users"]).select("user_id", "segment").distinct()
    )
    segment_totals = (
        with_balance_status(user_segments, tables["repayments"])
        .groupBy("segment")
        .agg(
            count("*").alias("users"),
            count_if(is_active()).alias("active_users"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_counts(codes.ALL_TIERS, "users"),
            *tier_balances_cents(codes.ALL_TIERS),
        )
    )
    tier_structs = [
        struct(
            lit(tier).alias("tier"),
            col(f"dpd{tier}_users").alias("overdue_users"),
            col(f"dpd{tier}_cents").alias("overdue_cents"),
        )
        for tier in codes.ALL_TIERS
    ]
    return segment_totals.select("*", inline(array(*tier_structs))).select(
        "segment",
        "tier",
        "users",
        "active_users",
        "outstanding_cents",
        "overdue_users",
        "overdue_cents",
        safe_divide("overdue_users", "active_users").alias("user_rate"),
        safe_divide("overdue_cents", "outstanding_cents").alias("amount_rate"),
    )


def credit_utilisation_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return used credit, credit limits and the customer default rate per utilisation band."""
    tables = Warehouse(spark, source)
    customers = (
        tables["users"]
        .groupBy("user_id")
        .agg(
            zeroifnull(F.max("used_credit_cents")).alias("used_cents"),
            zeroifnull(F.max("credit_limit_cents")).alias("limit_cents"),
        )
    )
    band = when(col("limit_cents") <= 0, "no_limit")
    for band_name, max_percent in UTILISATION_BANDS.items():
        band = band.when(
            col("used_cents") * 100 <= col("limit_cents") * max_percent, band_name
        )
    return (
        customers.join(get_defaulters(tables["repayments"]), "user_id", "left")
        .groupBy(band.otherwise("over_limit").alias("band"))
        .agg(
            count("*").alias("users"),
            F.sum("used_cents").alias("used_cents"),
            F.sum("limit_cents").alias("limit_cents"),
            count("in_default").alias("dpd30_users"),
        )
        .withColumn("dpd30_rate", safe_divide("dpd30_users", "users"))
    )


def org_risk_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up customers, balances and defaults to each of the six organization levels; ``depth`` 0 is the grand total.

    A customer can belong to several paths with a common prefix. To avoid double counting, each customer's paths are
    sorted and a path contributes only from the first depth at which it differs from the previous one. This allows
    pre-aggregating by path, so only the per-path totals are exploded across levels rather than every customer row.
    """
    tables = Warehouse(spark, source)
    user_paths = with_balance_status(
        tables["users"].select("user_id", *ORG_LEVELS).distinct(), tables["repayments"]
    )
    user_window = Window.partitionBy("user_id").orderBy(*ORG_LEVELS)
    first_depth = when(row_number().over(user_window) == 1, 0)
    for depth, level in enumerate(ORG_LEVELS, start=1):
        first_depth = first_depth.when(
            ~lag(level).over(user_window).eqNullSafe(col(level)), depth
        )

    path_totals = (
        user_paths.withColumn("first_depth", first_depth)
        .groupBy("first_depth", *ORG_LEVELS)
        .agg(
            count("*").alias("users"),
            count_if(is_active()).alias("active_users"),
            *tier_counts([codes.DEFAULT_DPD], "users"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_balances_cents([codes.DEFAULT_DPD]),
        )
    )
    measure_cols = path_totals.drop("first_depth", *ORG_LEVELS).columns
    level_cols = [
        when(col("depth") >= depth, col(level)).alias(level)
        for depth, level in enumerate(ORG_LEVELS, 1)
    ]
    return (
        path_totals.withColumn(
            "depth", explode(sequence("first_depth", lit(len(ORG_LEVELS))))
        )
        .groupBy("depth", *level_cols)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
    )
