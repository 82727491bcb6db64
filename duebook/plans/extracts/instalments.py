"""Instalment plan extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, isnotnull

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_month
from duebook.functions.delinquency import (
    is_active,
    has_reached_tier,
    tier_balances_units,
)
from duebook.operators.balances import aggregate_balance_status
from duebook.sources.warehouse import Source, Warehouse


def early_arrears(
    spark: SparkSession, source: Source, *, min_dpd: int = 1, max_dpd: int = 29
) -> DataFrame:
    """Return instalments that are overdue but not yet in default."""
    overdue = Warehouse(spark, source)["repayments"].filter(
        col("dpd").between(min_dpd, max_dpd)
    )
    return overdue.select(
        "user_id", "order_id", "instalment_no", "due_on", "dpd", "outstanding_cents"
    )


def upcoming_reminders(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    notice_days: int = 3
) -> DataFrame:
    """Return each order's upcoming due dates, with the reminder date and the date it would default if unpaid."""
    upcoming = Warehouse(spark, source)["repayments"].filter(
        is_active() & (col("due_on") >= run_date)
    )
    return (
        upcoming.select("user_id", "order_id", "due_on")
        .distinct()
        .withColumns(
            {
                "remind_on": date_sub("due_on", notice_days),
                "defaults_on": date_add("due_on", codes.DEFAULT_DPD),
            }
        )
    )


def paid_instalments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment history: all paid instalments with their days past due at settlement."""
    paid = Warehouse(spark, source)["repayments"].filter(isnotnull("settled_dpd"))
    return paid.select(
        "user_id",
        "order_id",
        "instalment_no",
        "due_on",
        "settled_dpd",
        "principal_cents",
    )


def arrears_by_due_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ageing report: unpaid principal of instalments at or past each overdue tier, per due month."""
    repayments = Warehouse(spark, source)["repayments"]
    return repayments.groupBy(truncate_to_month("due_on").alias("due_month")).agg(
        *tier_balances_units(codes.ALL_TIERS)
    )


def customers_in_default(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and overdue balances of customers with an instalment in default."""
    repayments = Warehouse(spark, source)["repayments"].filter(isnotnull("user_id"))
    return aggregate_balance_status(repayments).filter(
        has_reached_tier(codes.DEFAULT_DPD)
    )
