"""Daily applications, approvals and applicant balances for one product and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_day, in_trailing_days
from duebook.functions.numbers import (
    safe_divide,
    multiply_cents,
    to_units,
    to_whole_units,
)
from duebook.functions.rules import is_credit_request, is_approved, is_newly_approved
from duebook.operators.balances import aggregate_snapshots
from duebook.sources.warehouse import Source, Warehouse

_BALANCE_COLUMNS = ("principal", "outstanding")


def daily_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    days: int = 7,
    product: int = codes.WHITE_COLLAR_PRODUCT,
    channel: int = codes.OFFLINE_CHANNEL,
    per_user_day: bool = False,
) -> DataFrame:
    """Report daily applications, approvals and applicant balances (in whole units) for the trailing ``days``.

    Only attempts by customers with a loan are counted, and a customer's full balance is added once per attempt.
    With ``per_user_day``, applications are deduplicated to one attempt per customer and day.
    """
    return (
        _aggregate_borrower_attempts(
            Warehouse(spark, source), run_date, days, product, channel, per_user_day
        )
        .groupBy("apply_date")
        .agg(
            F.sum("applications").alias("applications"),
            F.sum("approvals").alias("approvals"),
            *[
                to_whole_units(_sum_weighted_by_attempts(name)).alias(name)
                for name in _BALANCE_COLUMNS
            ],
        )
        .orderBy("apply_date")
    )


def daily_funnel_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    days: int = 7,
    product: int = codes.WHITE_COLLAR_PRODUCT,
    channel: int = codes.OFFLINE_CHANNEL,
) -> DataFrame:
    """Report the ``daily_funnel`` attempts per day, with the number of distinct outcomes (approved or other)."""
    any_approved = F.sum("approvals") > 0
    any_other = F.sum("attempts") > F.sum("approvals")
    return (
        _aggregate_borrower_attempts(
            Warehouse(spark, source), run_date, days, product, channel
        )
        .groupBy("apply_date")
        .agg(
            F.sum("applications").alias("applications"),
            (any_approved.cast("long") + any_other.cast("long")).alias(
                "distinct_outcomes"
            ),
            to_units(_sum_weighted_by_attempts("principal")).alias("principal"),
        )
    )


def daily_funnel_by_person(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    product: int = codes.WHITE_COLLAR_PRODUCT,
    channel: int = codes.OFFLINE_CHANNEL,
) -> DataFrame:
    """Report the full-history funnel, counting each applicant once per day whether or not they have a loan."""
    tables = Warehouse(spark, source)
    daily_applicants_df = (
        _filter_credit_requests(tables, product, channel)
        .filter(isnotnull("user_id") & isnotnull("created_at"))
        .groupBy("user_id", truncate_to_day("created_at").alias("apply_date"))
        .agg(F.max("state").alias("state"))
    )
    return (
        daily_applicants_df.join(
            aggregate_snapshots(tables.snapshot(run_date)), "user_id", "left"
        )
        .groupBy("apply_date")
        .agg(
            count("*").alias("applicants"),
            count_if(is_approved()).alias("approved_users"),
            count("loan_rows").alias("borrowers"),
            safe_divide(count_if(is_approved()), count("*")).alias("approval_rate"),
            *[
                to_units(F.sum(f"{name}_cents")).alias(name)
                for name in _BALANCE_COLUMNS
            ],
        )
    )


def _filter_credit_requests(tables: Warehouse, product: int, channel: int) -> DataFrame:
    is_in_scope = (col("product_code") == product) & (col("channel") == channel)
    return tables["credit_applications"].filter(is_in_scope & is_credit_request())


def _aggregate_borrower_attempts(
    tables: Warehouse,
    run_date: date,
    days: int,
    product: int,
    channel: int,
    per_user_day: bool = False,
) -> DataFrame:
    """Count attempts per borrower and day, and join the snapshot totals for ``run_date``.

    A borrower's rows with the same timestamp are deduplicated to one attempt with the maximum ``state``.
    """
    attempts_df = (
        _filter_credit_requests(tables, product, channel)
        .filter(in_trailing_days("created_at", run_date, days, include_today=False))
        .groupBy(
            "user_id",
            (
                truncate_to_day("created_at").alias("created_at")
                if per_user_day
                else "created_at"
            ),
        )
        .agg(F.max("state").alias("state"))
    )
    daily_attempts_df = attempts_df.groupBy(
        "user_id", truncate_to_day("created_at").alias("apply_date")
    ).agg(
        count("*").alias("attempts"),
        count("state").alias("applications"),
        count_if(is_newly_approved()).alias("approvals"),
    )
    return daily_attempts_df.join(
        aggregate_snapshots(tables.snapshot(run_date)), "user_id"
    )


def _sum_weighted_by_attempts(balance_name: str) -> Column:
    return F.sum(multiply_cents(f"{balance_name}_cents", "attempts"))
