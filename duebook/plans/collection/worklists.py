"""Collection worklists and weekly changes in overdue status."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.delinquency import is_active, has_reached_tier
from duebook.functions.rules import has_manager, is_real_customer
from duebook.operators.balances import aggregate_balance_status
from duebook.operators.joins import join_skewed
from duebook.operators.ranking import rank_within_groups
from duebook.sources.tables import output_folder, replace_table
from duebook.sources.warehouse import Source, Warehouse

CENTRAL_POOL_MANAGER_ID = codes.UNASSIGNED_MANAGER


def collection_worklists(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the ``collection_worklists`` table: one row per overdue customer, ranked per owner by descending DPD.

    The owner is the customer's account manager, or the central pool if none of their managers is still employed.
    """
    tables = Warehouse(spark, source)
    overdue_customers = aggregate_balance_status(
        tables["repayments"].filter(is_real_customer())
    ).filter(has_reached_tier(1) & is_active())
    employed_managers = (
        tables["managers"]
        .filter(has_manager() & (col("employed") == 1))
        .select("manager_id")
    )
    owners = (
        join_skewed(
            tables["user_managers"].filter(has_manager()),
            employed_managers,
            ["manager_id"],
            "left_semi",
        )
        .groupBy("user_id")
        .agg(F.max("manager_id").alias("owner_id"))
    )
    assigned = overdue_customers.join(owners, "user_id", "left").fillna(
        CENTRAL_POOL_MANAGER_ID, ["owner_id"]
    )
    ranked = rank_within_groups(
        assigned, ["owner_id"], [desc("dpd"), desc("outstanding_cents"), asc("user_id")]
    )
    worklists = ranked.select(
        "user_id",
        "owner_id",
        col("rank").alias("priority"),
        "dpd",
        "outstanding_cents",
        "overdue_cents",
    )
    return replace_table(
        worklists, output_folder(spark, output), "collection_worklists", database
    )


def overdue_weekly_changes(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE, days: int = 7
) -> DataFrame:
    """Classify customers overdue on ``run_date`` or ``days`` days earlier as vanished, cured, new, paying or stuck."""
    snapshot_dates = {"before": run_date - timedelta(days=days), "now": run_date}

    def build_snapshot_aggs(label: str) -> list[Column]:
        is_on_date = col("snapshot_date") == snapshot_dates[label]
        has_snapshot = bool_or(is_on_date)
        return [
            when(has_snapshot, zeroifnull(F.max(when(is_on_date, col("dpd"))))).alias(
                f"dpd_{label}"
            ),
            when(
                has_snapshot,
                zeroifnull(F.sum(when(is_on_date, col("outstanding_cents")))),
            ).alias(f"cents_{label}"),
        ]

    customers = (
        Warehouse(spark, source)["loan_snapshots"]
        .filter(
            col("snapshot_date").isin(*snapshot_dates.values()) & isnotnull("user_id")
        )
        .groupBy("user_id")
        .agg(*build_snapshot_aggs("before"), *build_snapshot_aggs("now"))
    )
    movement = (
        when(isnull("dpd_now"), "vanished")
        .when(col("dpd_now") < 1, "cured")
        .when(zeroifnull("dpd_before") < 1, "new")
        .when(col("cents_now") < col("cents_before"), "paying")
        .otherwise("stuck")
    )
    return customers.filter(greatest("dpd_before", "dpd_now") >= 1).select(
        "user_id",
        movement.alias("movement"),
        "dpd_before",
        "cents_before",
        "dpd_now",
        "cents_now",
    )
