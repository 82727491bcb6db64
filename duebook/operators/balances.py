"""Aggregations of instalments and snapshots to one row per customer, order or loan-day.

All are plain aggregations, so partial aggregation reduces even the largest account to one row per task before the
shuffle. Spark prunes any measures that a job does not use, along with their input columns.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lead, lit, when, zeroifnull

from duebook import codes
from duebook.functions.dates import in_period, is_month_end, next_month_end
from duebook.functions.delinquency import lateness, loan_tier, has_reached_tier
from duebook.functions.numbers import sum_where


def aggregate_repayments(
    repayments: DataFrame,
    keys: Sequence[str],
    since: date | None,
    until: date | None = None,
) -> DataFrame:
    """Aggregate instalments created in the period by ``keys``: maximum days past due, earliest dates and totals."""
    return (
        repayments.filter(in_period("created_at", since, until))
        .groupBy(*keys)
        .agg(
            count("*").alias("instalment_rows"),
            F.max("dpd").alias("dpd"),
            F.max("settled_dpd").alias("settled_dpd"),
            F.min("due_on").alias("first_due_on"),
            F.min("created_at").alias("first_created_at"),
            F.sum("principal_cents").alias("principal_cents"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
        )
    )


def aggregate_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str] = ("user_id",),
    special_type: int = codes.SPECIAL_ORDER_TYPE,
) -> DataFrame:
    """Aggregate snapshots by ``keys``: maximum ``dpd``, earliest dates, totals and principal by order type."""
    is_special = col("order_type") == special_type
    return snapshots.groupBy(*keys).agg(
        count("*").alias("loan_rows"),
        F.max("dpd").alias("dpd"),
        F.min("booked_on").alias("first_booked_on"),
        F.min("next_due_on").alias("next_due_on"),
        F.sum("principal_cents").alias("principal_cents"),
        sum_where(~is_special, "principal_cents").alias("principal_standard_cents"),
        sum_where(is_special, "principal_cents").alias("principal_special_cents"),
        F.sum("outstanding_cents").alias("outstanding_cents"),
    )


def aggregate_balance_status(
    df: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate instalments or loans by ``keys``: maximum ``dpd``, outstanding and overdue totals. Nulls become 0."""
    return df.groupBy(*keys).agg(
        zeroifnull(F.max("dpd")).alias("dpd"),
        zeroifnull(F.sum("outstanding_cents")).alias("outstanding_cents"),
        zeroifnull(sum_where(has_reached_tier(1), "outstanding_cents")).alias(
            "overdue_cents"
        ),
    )


def with_balance_status(customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Add the ``aggregate_balance_status`` columns, filled with 0 for customers without instalments.

    The join does not handle skew, so ``customers`` should have few rows per customer.
    """
    joined = customers.join(aggregate_balance_status(repayments), "user_id", "left")
    return joined.fillna(0, ["dpd", "outstanding_cents", "overdue_cents"])


def get_defaulters(repayments: DataFrame) -> DataFrame:
    """Return one row per customer with an instalment currently in default, with ``in_default`` set to true."""
    defaulted = repayments.filter(
        has_reached_tier(codes.DEFAULT_DPD) & isnotnull("user_id")
    )
    return defaulted.select("user_id").distinct().withColumn("in_default", lit(True))


def filter_seasoned_instalments(repayments: DataFrame, run_date: date) -> DataFrame:
    """Keep the instalments that fell due long enough before ``run_date`` that they could have defaulted."""
    return repayments.filter(
        col("due_on") <= run_date - timedelta(days=codes.DEFAULT_DPD)
    )


def label_borrower_outcomes(repayments: DataFrame, run_date: date) -> DataFrame:
    """Return one row per customer with seasoned instalments, with ``is_bad`` true if any of them ever defaulted."""
    seasoned = filter_seasoned_instalments(repayments, run_date).filter(
        isnotnull("user_id")
    )
    return seasoned.groupBy("user_id").agg(
        (zeroifnull(F.max(lateness())) >= codes.DEFAULT_DPD).alias("is_bad")
    )


def get_daily_loan_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per loan and snapshot date, taking the maximum of each measure, and add ``tier``."""
    return (
        snapshots.groupBy("order_id", "snapshot_date")
        .agg(
            *[
                zeroifnull(F.max(name)).alias(name)
                for name in ("dpd", "principal_cents", "outstanding_cents")
            ]
        )
        .withColumn("tier", loan_tier())
    )


def get_month_end_transitions(snapshots: DataFrame) -> DataFrame:
    """Return deduplicated month-end snapshots with ``next_tier``, the loan's tier at the next month end.

    ``next_tier`` is null if that snapshot is missing. Each window partition holds at most one row per month.
    """
    loan_window = Window.partitionBy("order_id").orderBy("snapshot_date")
    has_next_month = lead("snapshot_date").over(loan_window) == next_month_end(
        "snapshot_date"
    )
    month_end_snapshots = get_daily_loan_snapshots(
        snapshots.filter(is_month_end("snapshot_date"))
    )
    return month_end_snapshots.withColumn(
        "next_tier", when(has_next_month, lead("tier").over(loan_window))
    )
