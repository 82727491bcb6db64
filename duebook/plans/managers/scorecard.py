"""Weekly scorecard of credit, balances and delinquency per account manager."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from duebook import codes
from duebook.clock import RUN_TIME
from duebook.functions.delinquency import (
    is_active,
    has_reached_tier,
    tier_balances_cents,
    tier_counts,
)
from duebook.functions.numbers import (
    sum_of_products,
    sum_where,
    multiply_cents,
    to_units,
)
from duebook.operators.balances import aggregate_repayments
from duebook.operators.customers import (
    count_base_approvals,
    get_credited_profiles,
    with_manager_details,
)
from duebook.operators.export import with_export_metadata
from duebook.operators.joins import count_duplicates, join_skewed
from duebook.sources.schemas import ORG_LEVELS, REGION_LEVELS
from duebook.sources.tables import output_folder, read_table, replace_table
from duebook.sources.warehouse import Source, Warehouse

SCORECARD_TABLE = "manager_risk"
SCORECARD_SINCE = date(2017, 7, 1)

_IDENTITY_COLUMNS = ("manager_name", "employed")
_ORG_UNIT_COLUMNS = ("manager_department", "manager_district", "manager_center")
_CREDIT_COLUMNS = ("used_credit", "credit_limit")
_BALANCE_COLUMNS = ("principal", "outstanding")
_MAIN_MEASURES = (
    *_CREDIT_COLUMNS,
    "active_users",
    *[f"dpd{tier}_users" for tier in codes.OVERDUE_TIERS],
    "max_dpd",
    *_BALANCE_COLUMNS,
    *[f"dpd{tier}_amount" for tier in codes.OVERDUE_TIERS],
)
_EXTRA_MEASURES = (
    "approved_users",
    f"dpd{codes.LOSS_DPD}_users",
    f"dpd{codes.LOSS_DPD}_amount",
)


def build_scorecard(
    tables: Warehouse, since: date = SCORECARD_SINCE, dedupe_applications: bool = False
) -> DataFrame:
    """Build the ``manager_scorecard`` DataFrame without writing it.

    Approval counts and duplicate manager rows are applied as weights, and managers are joined only after customers
    have been aggregated, which avoids join fan-out.
    """
    group_cols = [*ORG_LEVELS, "segment", "manager_id", "cohort_date"]
    customers = (
        get_credited_profiles(tables["users"], since)
        .groupBy("user_id", *group_cols)
        .agg(
            count("*").alias("profiles"),
            *[
                F.sum(f"{name}_cents").alias(f"{name}_cents")
                for name in _CREDIT_COLUMNS
            ],
        )
    )
    approvals = lit(1) if dedupe_applications else col("approvals")
    balance_weight = col("profiles") * approvals
    amount_aggs = {
        name: F.sum(multiply_cents(f"{name}_cents", approvals))
        for name in _CREDIT_COLUMNS
    }
    amount_aggs |= {
        name: F.sum(multiply_cents(f"{name}_cents", balance_weight))
        for name in _BALANCE_COLUMNS
    }
    amount_aggs |= {
        f"dpd{n}_amount": sum_where(
            has_reached_tier(n), multiply_cents("outstanding_cents", balance_weight)
        )
        for n in codes.ALL_TIERS
    }
    group_totals = (
        _with_approvals_and_balances(customers, tables, since)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("approved_users"),
            count_if(is_active()).alias("active_users"),
            *tier_counts(codes.ALL_TIERS, "users"),
            F.max("dpd").alias("max_dpd"),
            *[total.alias(name) for name, total in amount_aggs.items()],
        )
    )
    managers = count_duplicates(
        tables["managers"].select("manager_id", *_IDENTITY_COLUMNS, *_ORG_UNIT_COLUMNS)
    )
    return (
        join_skewed(group_totals, managers, ["manager_id"], "left")
        .withColumns(
            {
                name: to_units(col(name) * coalesce("copies", lit(1)))
                for name in amount_aggs
            }
        )
        .select(
            *ORG_LEVELS,
            "segment",
            "manager_id",
            *_IDENTITY_COLUMNS,
            *_ORG_UNIT_COLUMNS,
            "cohort_date",
            *_MAIN_MEASURES,
            *_EXTRA_MEASURES,
        )
    )


def manager_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
    since: date = SCORECARD_SINCE,
    dedupe_applications: bool = False,
) -> DataFrame:
    """Write ``manager_risk``: credit, balances and delinquency per manager, organization, segment and cohort date.

    Customers are counted once, but their amounts are counted once per approved application unless
    ``dedupe_applications`` is set.
    """
    scorecard = build_scorecard(Warehouse(spark, source), since, dedupe_applications)
    return replace_table(
        scorecard, output_folder(spark, output), SCORECARD_TABLE, database
    )


def manager_scorecard_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
    run_time: datetime = RUN_TIME,
    refresh: bool = True,
) -> DataFrame:
    """Return the saved scorecard in the reporting system's schema, rebuilding it first if ``refresh`` is set.

    The table is read from the catalog if ``database`` is given, and from ``output`` otherwise.
    """
    folder = output_folder(spark, output)
    if refresh:
        manager_scorecard(spark, source, output=folder, database=database)
    scorecard = (
        spark.table(f"{database}.{SCORECARD_TABLE}")
        if database
        else read_table(spark, folder, SCORECARD_TABLE)
    )
    scorecard = scorecard.withColumnRenamed("segment", "user_segment")
    export_cols = [
        *ORG_LEVELS,
        "manager_id",
        *_IDENTITY_COLUMNS,
        *_MAIN_MEASURES,
        "cohort_date",
        *_ORG_UNIT_COLUMNS,
        "user_segment",
    ]
    return with_export_metadata(
        scorecard.select(*export_cols, *_EXTRA_MEASURES), run_time
    )


def manager_scorecard_counted_once(
    spark: SparkSession, source: Source, *, since: date = SCORECARD_SINCE
) -> DataFrame:
    """Return manager totals over deduplicated customers, alongside the balance inflated by repeated approvals."""
    tables = Warehouse(spark, source)
    customers = count_duplicates(
        get_credited_profiles(tables["users"], since).select("user_id", "manager_id"),
        "profiles",
    )
    inflated_balance = sum_of_products(
        "outstanding_cents", col("profiles") * col("approvals")
    )
    return (
        _with_approvals_and_balances(customers, tables, since)
        .fillna(0, ["principal_cents", "outstanding_cents"])
        .groupBy("manager_id")
        .agg(
            count("*").alias("approved_users"),
            count_if(is_active()).alias("active_users"),
            *tier_counts([codes.DEFAULT_DPD], "users"),
            F.sum("principal_cents").alias("principal_cents"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_balances_cents([codes.DEFAULT_DPD]),
            inflated_balance.alias("inflated_outstanding_cents"),
        )
    )


def manager_borrower_roster(
    spark: SparkSession, source: Source, *, since: date = SCORECARD_SINCE
) -> DataFrame:
    """List the scorecard's customers with an outstanding balance, per manager, organization, segment and cohort date.

    Customers without a balance are collapsed into one row per group with a null ``borrower_id``.
    """
    tables = Warehouse(spark, source)
    group_cols = [*REGION_LEVELS, "segment", "manager_id", "cohort_date"]
    customers = get_credited_profiles(tables["users"], since).select(
        "user_id", *group_cols
    )
    roster = (
        _with_approvals_and_balances(customers, tables, since)
        .select(*group_cols, when(is_active(), col("user_id")).alias("borrower_id"))
        .distinct()
    )
    detail_cols = [*_IDENTITY_COLUMNS, *_ORG_UNIT_COLUMNS]
    managers = tables["managers"].select("manager_id", *detail_cols).distinct()
    return with_manager_details(roster, managers, detail_cols).select(
        *REGION_LEVELS,
        "segment",
        "manager_id",
        *detail_cols,
        "cohort_date",
        "borrower_id",
    )


def _with_approvals_and_balances(
    customers: DataFrame, tables: Warehouse, since: date
) -> DataFrame:
    """Filter to approved customers and add their ``approvals`` count and repayment totals, if any."""
    repayment_totals = aggregate_repayments(tables["repayments"], ["user_id"], since)
    balances = repayment_totals.select(
        "user_id", "dpd", "principal_cents", "outstanding_cents"
    )
    approved_users = count_base_approvals(tables["credit_applications"], since).join(
        balances, "user_id", "left"
    )
    return join_skewed(customers, approved_users, ["user_id"])
