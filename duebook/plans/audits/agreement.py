"""Reconciliation checks between source systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    equal_null,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from duebook.clock import RUN_DATE
from duebook.functions.rules import has_manager, is_approved
from duebook.operators.joins import union_by_name
from duebook.sources.warehouse import Source, Warehouse


def loan_balance_reconciliation(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return loans whose order, instalment plan and ``run_date`` snapshot disagree, with the first failed check."""
    tables = Warehouse(spark, source)
    dfs_by_system = {
        "order": tables["loan_orders"]
        .filter(is_approved())
        .select("order_id", "amount_cents"),
        "plan": tables["repayments"].select(
            "order_id",
            col("principal_cents").alias("plan_principal_cents"),
            col("outstanding_cents").alias("plan_outstanding_cents"),
        ),
        "snapshot": tables.snapshot(run_date).select(
            "order_id", col("outstanding_cents").alias("snapshot_outstanding_cents")
        ),
    }
    sum_cols = [
        "plan_principal_cents",
        "plan_outstanding_cents",
        "snapshot_outstanding_cents",
    ]
    loans_df = (
        union_by_name(
            df.withColumn(f"in_{system}", lit(True))
            for system, df in dfs_by_system.items()
        )
        .groupBy("order_id")
        .agg(
            *[F.max(f"in_{system}").alias(f"in_{system}") for system in dfs_by_system],
            F.max("amount_cents").alias("order_cents"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    finding = coalesce(
        *[when(isnull(f"in_{system}"), f"no_{system}") for system in dfs_by_system],
        when(~equal_null("order_cents", "plan_principal_cents"), "principal_differs"),
        when(
            ~equal_null("plan_outstanding_cents", "snapshot_outstanding_cents"),
            "outstanding_differs",
        ),
    )
    return loans_df.select(
        "order_id", finding.alias("finding"), "order_cents", *sum_cols
    ).filter(isnotnull("finding"))


def manager_assignment_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with conflicting manager assignments in their profile and the sales system.

    A conflict is multiple managers in either system, a manager in only one system, or a different manager in each.
    """
    tables = Warehouse(spark, source)
    dfs_by_system = {"profile": tables["users"], "sales": tables["user_managers"]}
    assignments_df = union_by_name(
        df.filter(has_manager()).select("user_id", col("manager_id").alias(system))
        for system, df in dfs_by_system.items()
    )
    # collect_set deduplicates, so the array size is bounded by the number of managers even for a skewed customer.
    customers_df = assignments_df.groupBy("user_id").agg(
        *[sort_array(collect_set(system)).alias(system) for system in dfs_by_system]
    )
    finding = (
        when((size("profile") > 1) | (size("sales") > 1), "several")
        .when(size("sales") == 0, "profile_only")
        .when(size("profile") == 0, "sales_only")
        .when(col("profile") != col("sales"), "different")
    )
    manager_lists = [
        array_join(col(system).cast("array<string>"), ",").alias(f"{system}_managers")
        for system in dfs_by_system
    ]
    return customers_df.select(
        "user_id", finding.alias("finding"), *manager_lists
    ).filter(isnotnull("finding"))
