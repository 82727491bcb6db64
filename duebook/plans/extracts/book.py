"""Loan snapshot extracts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from duebook import codes
from duebook.clock import CUTOFF, RUN_DATE, RUN_TIME
from duebook.functions.dates import is_month_end, truncate_to_month
from duebook.functions.delinquency import (
    is_active,
    is_matured,
    maturity_counts,
    tier_balances_units,
    tier_counts,
)
from duebook.functions.numbers import cents_to_units, sum_where, to_units
from duebook.operators.balances import get_daily_loan_snapshots, aggregate_snapshots
from duebook.operators.export import with_export_metadata
from duebook.sources.tables import output_folder, replace_table
from duebook.sources.warehouse import Source, Warehouse


def loans_on_day(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the loan snapshot for ``run_date``."""
    return Warehouse(spark, source).snapshot(run_date)


def book_totals(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row of control totals for the ``run_date`` snapshot, even if the snapshot is empty."""
    sums = [
        F.sum(name).alias(name) for name in ("principal_cents", "outstanding_cents")
    ]
    snapshot = Warehouse(spark, source).snapshot(run_date)
    return snapshot.agg(
        count("*").alias("loan_rows"), *sums, F.max("dpd").alias("max_dpd")
    )


def principal_by_loan_kind(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    special_type: int = codes.SPECIAL_ORDER_TYPE,
) -> DataFrame:
    """Split each customer's principal into standard and special-purpose loans; unknown types count toward neither."""
    totals = aggregate_snapshots(
        Warehouse(spark, source).snapshot(run_date), special_type=special_type
    )
    return totals.select(
        "user_id",
        *cents_to_units("principal", "principal_standard", "principal_special"),
    )


def overdue_customers_by_order_type(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count customers with an outstanding balance and customers at or past each overdue tier, per order type."""
    counts = [
        count_if(is_active()).alias("active_users"),
        *tier_counts(codes.ALL_TIERS, "users"),
    ]
    return (
        _aggregate_by_customer_and_order_type(Warehouse(spark, source), run_date)
        .groupBy("order_type")
        .agg(*counts)
    )


def overdue_amounts_by_order_type(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum the full outstanding balances of customers at or past each overdue tier, within each order type."""
    amounts = [
        to_units(F.sum("outstanding_cents")).alias("outstanding"),
        *tier_balances_units(codes.ALL_TIERS),
    ]
    return (
        _aggregate_by_customer_and_order_type(Warehouse(spark, source), run_date)
        .groupBy("order_type")
        .agg(*amounts)
    )


def large_exposures_by_order_type(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    min_cents: int = 1_000_000,
) -> DataFrame:
    """Return the count and total balance of customers who owe at least ``min_cents`` within each order type."""
    large_exposures = _aggregate_by_customer_and_order_type(
        Warehouse(spark, source), run_date
    ).filter(col("outstanding_cents") >= min_cents)
    return large_exposures.groupBy("order_type").agg(
        count("*").alias("users"), F.sum("outstanding_cents").alias("owed_cents")
    )


def maturity_by_first_loan_month(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute the portfolio report's maturity metrics for the whole loan book, by customer's first-loan month."""
    loans = (
        Warehouse(spark, source)
        .snapshot(run_date)
        .filter(isnotnull("user_id") & (col("booked_on") <= cutoff))
    )
    matured_balance = to_units(
        sum_where(is_matured(1, cutoff), "outstanding_cents")
    ).alias("matured1_outstanding")
    first_month = truncate_to_month("first_booked_on").alias("first_loan_month")
    return (
        aggregate_snapshots(loans)
        .groupBy(first_month)
        .agg(*maturity_counts(cutoff), matured_balance)
    )


def active_borrowers(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact counts of active and overdue customers per snapshot date, for validating approximate counts."""
    customers = (
        Warehouse(spark, source)["loan_snapshots"]
        .filter(isnotnull("user_id"))
        .groupBy("snapshot_date", "user_id")
        .agg(*[F.max(name).alias(name) for name in ("outstanding_cents", "dpd")])
    )
    counts = [
        count_if(is_active()).alias("active_users"),
        *tier_counts(codes.OVERDUE_TIERS, "users"),
    ]
    return customers.groupBy("snapshot_date").agg(*counts)


def customer_exposure_export(
    spark: SparkSession, source: Source, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each customer's days past due and balance on the run date, for export to the reporting system."""
    totals = aggregate_snapshots(Warehouse(spark, source).snapshot(run_time.date()))
    return with_export_metadata(
        totals.select("user_id", "dpd", *cents_to_units("outstanding")), run_time
    )


def month_end_book(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Write loan counts and balances per month end and overdue tier to the catalog table ``month_end_book``."""
    month_end_snapshots = Warehouse(spark, source)["loan_snapshots"].filter(
        is_month_end("snapshot_date")
    )
    tier_totals = (
        get_daily_loan_snapshots(month_end_snapshots)
        .groupBy("snapshot_date", "tier")
        .agg(
            count("*").alias("loans"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
        )
    )
    return replace_table(
        tier_totals, output_folder(spark, output), "month_end_book", database
    )


def write_off_candidates(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str = "default",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the catalog table ``write_off_candidates`` with the open loans in the loss tier on ``run_date``."""
    loss_tier_loans = get_daily_loan_snapshots(
        Warehouse(spark, source).snapshot(run_date)
    ).filter(col("tier") == codes.LOSS_DPD)
    candidates = loss_tier_loans.select("order_id", "dpd", "outstanding_cents")
    return replace_table(
        candidates, output_folder(spark, output), "write_off_candidates", database
    )


def _aggregate_by_customer_and_order_type(
    tables: Warehouse, run_date: date
) -> DataFrame:
    return aggregate_snapshots(
        tables.snapshot(run_date).filter(isnotnull("user_id")),
        ["user_id", "order_type"],
    )
