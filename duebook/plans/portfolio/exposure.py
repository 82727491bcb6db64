"""Portfolio exposure reports: balance history, customer concentration and principal runoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    zeroifnull,
)

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_month
from duebook.functions.delinquency import is_active, tier_balances_cents, tier_counts
from duebook.functions.numbers import safe_divide, sum_where
from duebook.functions.rules import is_real_customer
from duebook.operators.balances import get_defaulters, aggregate_balance_status
from duebook.operators.ranking import assign_quantile_bands
from duebook.sources.warehouse import Source, Warehouse


def portfolio_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer counts and balances by overdue tier per snapshot date, with the change from the previous one."""
    snapshots = Warehouse(spark, source)["loan_snapshots"].filter(is_real_customer())
    daily_totals = (
        aggregate_balance_status(snapshots, ["snapshot_date", "user_id"])
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("users"),
            count_if(is_active()).alias("active_users"),
            *tier_counts(codes.OVERDUE_TIERS, "users"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_balances_cents(codes.OVERDUE_TIERS),
        )
    )
    # An unpartitioned window is safe here: the aggregate has one row per day.
    prev_balance = lag("outstanding_cents").over(Window.orderBy("snapshot_date"))
    return daily_totals.withColumns(
        {
            "dpd30_rate": safe_divide("dpd30_cents", "outstanding_cents"),
            "change_cents": col("outstanding_cents") - prev_balance,
        }
    )


def exposure_concentration(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cumulative share of outstanding principal owed by the top 1%, 2%, ... of customers on ``run_date``."""
    loans = Warehouse(spark, source).snapshot(run_date).filter(isnotnull("user_id"))
    borrowers = (
        aggregate_balance_status(loans)
        .filter(is_active())
        .select("user_id", "outstanding_cents")
    )
    ranked_borrowers = assign_quantile_bands(
        borrowers, [desc("outstanding_cents"), asc("user_id")], 100
    )
    percentile_totals = ranked_borrowers.groupBy(col("band").alias("top_percent")).agg(
        count("*").alias("users"),
        F.sum("outstanding_cents").alias("outstanding_cents"),
        F.min("outstanding_cents").alias("smallest_cents"),
    )
    # Unpartitioned windows are safe here: the aggregate has at most 100 rows.
    balance_sum = F.sum("outstanding_cents")
    cumulative_share = safe_divide(
        balance_sum.over(Window.orderBy("top_percent")),
        balance_sum.over(Window.partitionBy()),
    )
    return percentile_totals.withColumn("cumulative_share", cumulative_share)


def principal_runoff(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return principal due per upcoming month, the portion owed by defaulted customers, and the remaining balance."""
    repayments = Warehouse(spark, source)["repayments"]
    upcoming_instalments = repayments.filter(is_active() & (col("due_on") >= run_date))
    due_month = truncate_to_month("due_on").alias("due_month")
    order_counts = upcoming_instalments.groupBy(due_month).agg(
        count_distinct("order_id").alias("orders")
    )
    due_amounts = (
        upcoming_instalments.distinct()
        .groupBy("user_id", due_month)
        .agg(F.sum("outstanding_cents").alias("due_cents"))
        .join(get_defaulters(repayments), "user_id", "left")
        .groupBy("due_month")
        .agg(
            F.sum("due_cents").alias("due_cents"),
            zeroifnull(sum_where(col("in_default"), "due_cents")).alias(
                "at_risk_cents"
            ),
        )
    )
    # An unpartitioned window is safe here: the aggregate has one row per month.
    later_months_window = Window.orderBy("due_month").rowsBetween(
        1, Window.unboundedFollowing
    )
    return order_counts.join(due_amounts, "due_month").withColumn(
        "remaining_cents", zeroifnull(F.sum("due_cents").over(later_months_window))
    )
