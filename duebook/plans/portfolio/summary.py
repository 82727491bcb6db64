"""Vehicle-loan portfolio summary, its underlying cohort and exposure reports, and its historical backfill."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from duebook import codes
from duebook.clock import CUTOFF, RUN_DATE, RUN_TIME
from duebook.functions.dates import truncate_to_day
from duebook.functions.delinquency import (
    is_active,
    is_matured,
    matured_tier,
    maturity_counts,
    tier_balances_units,
    tier_counts,
)
from duebook.functions.numbers import (
    cents_to_units,
    sum_where,
    multiply_cents,
    to_whole_units,
)
from duebook.operators.balances import aggregate_snapshots
from duebook.operators.customers import (
    aggregate_applicants,
    filter_approved_applications,
    with_reported_product,
)
from duebook.operators.export import with_export_metadata
from duebook.operators.joins import count_duplicates, join_skewed
from duebook.sources.scratch import materialize
from duebook.sources.tables import DailyTable, output_folder
from duebook.sources.warehouse import Source, Warehouse

VEHICLE_LOANS_SINCE = date(2017, 11, 20)

_AMOUNT_COLUMNS = (
    "principal",
    "principal_standard",
    "principal_special",
    "outstanding",
)


def portfolio_summary(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    run_time: datetime = RUN_TIME,
    since: date = VEHICLE_LOANS_SINCE,
    products: Sequence[int] = codes.VEHICLE_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
    max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS,
    special_type: int = codes.SPECIAL_ORDER_TYPE,
) -> DataFrame:
    """Summarize approved, borrowing, matured and overdue vehicle-loan customers and their balances per product.

    ``cutoff`` filters customers and loans and determines their maturity, but balances and days past due come from the
    run date's snapshot. Amounts are in whole currency units and are counted once per customer credit limit row.
    """
    tables = Warehouse(spark, source)
    cohort = aggregate_applicants(
        filter_approved_applications(
            tables["credit_applications"], products, since, cutoff, test_accounts
        )
    )
    customers = _count_by_reported_product(
        cohort.join(_count_limits_by_grant_date(tables), "user_id"),
        ["user_id"],
        max_gap_days,
    )
    loans = tables.snapshot(run_time.date()).filter(col("booked_on") <= cutoff)
    exposure = aggregate_snapshots(loans, special_type=special_type)
    summary = (
        customers.join(exposure, "user_id", "left")
        .groupBy("product_code")
        .agg(
            count("*").alias("approved_users"),
            count("loan_rows").alias("transacting_users"),
            count_if(is_active()).alias("active_users"),
            *maturity_counts(cutoff),
            *[_sum_in_whole_units(name).alias(name) for name in _AMOUNT_COLUMNS],
            *[
                _sum_in_whole_units(name, is_matured(1, cutoff)).alias(
                    f"matured1_{name}"
                )
                for name in ("principal", "outstanding")
            ],
            *_overdue_totals(),
        )
    )
    return with_export_metadata(summary, run_time)


def approved_cohort(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    since: date = VEHICLE_LOANS_SINCE,
    products: Sequence[int] = codes.VEHICLE_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
    max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS,
) -> DataFrame:
    """Return the portfolio summary's customers with their reported product, one row per credit limit record."""
    tables = Warehouse(spark, source)
    cohort = aggregate_applicants(
        filter_approved_applications(
            tables["credit_applications"], products, since, cutoff, test_accounts
        )
    )
    customers = with_reported_product(
        join_skewed(tables["credit_limits"], cohort, ["user_id"]), max_gap_days
    )
    return customers.select(
        "user_id",
        "applied_product",
        "applied_at",
        "base_auth_at",
        "gap_days",
        "product_code",
    )


def snapshot_exposure(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    run_date: date = RUN_DATE,
    special_type: int = codes.SPECIAL_ORDER_TYPE,
) -> DataFrame:
    """Return each customer's maximum days past due, balances and maturity.

    Uses the ``run_date`` snapshot, filtered to loans booked on or before ``cutoff``.
    """
    loans = (
        Warehouse(spark, source).snapshot(run_date).filter(col("booked_on") <= cutoff)
    )
    return aggregate_snapshots(loans, special_type=special_type).select(
        "user_id",
        "dpd",
        "next_due_on",
        *cents_to_units(*_AMOUNT_COLUMNS),
        matured_tier(cutoff).alias("matured_tier"),
    )


def portfolio_summary_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cutoffs: Sequence[date] | None = None,
    since: date = VEHICLE_LOANS_SINCE,
    products: Sequence[int] = codes.VEHICLE_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
    max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS,
) -> DataFrame:
    """Backfill the portfolio summary for multiple cutoffs in one pass, using each cutoff date's own snapshot.

    ``cutoffs`` defaults to every snapshot date. Overwrites the matching partitions of ``portfolio_summary_history``
    and leaves the others unchanged. Returns the full saved history.
    """
    tables = Warehouse(spark, source)
    snapshots = tables["loan_snapshots"].withColumnRenamed(
        "snapshot_date", "cutoff_date"
    )
    cutoff_dates = sorted(
        set(_collect_cutoff_dates(snapshots) if cutoffs is None else cutoffs)
    )

    # The earliest application per product is enough to determine a customer's product at any cutoff.
    products_desc = sorted(set(products), reverse=True)
    first_applications = (
        filter_approved_applications(
            tables["credit_applications"], products, since, test_accounts=test_accounts
        )
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("applied_at"),
            *[
                F.min(when(col("product_code") == p, col("created_at"))).alias(
                    f"at_{p}"
                )
                for p in products_desc
            ],
        )
    )
    product_at_cutoff = coalesce(
        *[when(col(f"at_{p}") <= col("cutoff_date"), p) for p in products_desc]
    )
    eligible_cutoffs = F.filter(
        lit(cutoff_dates).cast("array<date>"),
        lambda cutoff_date: col("applied_at") <= cutoff_date,
    )
    cohorts = (
        first_applications.join(_count_limits_by_grant_date(tables), "user_id")
        .withColumn("cutoff_date", explode(eligible_cutoffs))
        .withColumn("applied_product", product_at_cutoff)
    )

    join_keys = ["user_id", "cutoff_date"]
    loans = snapshots.filter(
        col("cutoff_date").isin(cutoff_dates) & (col("booked_on") <= col("cutoff_date"))
    )
    history = (
        _count_by_reported_product(cohorts, join_keys, max_gap_days)
        .join(aggregate_snapshots(loans, join_keys), join_keys, "left")
        .groupBy("cutoff_date", "product_code")
        .agg(
            count("*").alias("approved_users"),
            count_if(is_active()).alias("active_users"),
            *tier_counts([1], "users"),
            *[
                _sum_in_whole_units(name).alias(name)
                for name in ("principal", "outstanding")
            ],
            *_overdue_totals(),
        )
    )
    history_table = DailyTable(
        spark, output_folder(spark, output), "portfolio_summary_history", "cutoff_date"
    )
    history = materialize(history)
    history_table.replace_days(history)
    history_table.empty_days(
        set(cutoff_dates) - set(_collect_cutoff_dates(history)), like=history
    )
    return history_table.read(history.schema)


def _collect_cutoff_dates(df: DataFrame) -> list[date]:
    return [row.cutoff_date for row in df.select("cutoff_date").distinct().collect()]


def _count_limits_by_grant_date(tables: Warehouse) -> DataFrame:
    """Count credit limit rows per customer and grant date; no other limit field affects the reported product."""
    return count_duplicates(
        tables["credit_limits"].select(
            "user_id", truncate_to_day("base_auth_at").alias("base_auth_at")
        )
    )


def _count_by_reported_product(
    cohort: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    cohort_with_product = with_reported_product(cohort, max_gap_days)
    return cohort_with_product.groupBy(*keys, "product_code").agg(
        F.sum("copies").alias("copies")
    )


def _sum_in_whole_units(name: str, condition: Column | None = None) -> Column:
    weighted_cents = multiply_cents(f"{name}_cents", "copies")
    return to_whole_units(
        F.sum(weighted_cents)
        if condition is None
        else sum_where(condition, weighted_cents)
    )


def _overdue_totals() -> list[Column]:
    return tier_balances_units(
        codes.OVERDUE_TIERS,
        multiply_cents("outstanding_cents", "copies"),
        to_whole_units,
    )
