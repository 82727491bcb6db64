"""Comparisons of account managers by portfolio default rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    row_number,
    when,
)

from duebook import codes
from duebook.functions.delinquency import is_active, tier_balances_cents, tier_counts
from duebook.functions.numbers import safe_divide
from duebook.operators.balances import aggregate_balance_status, with_balance_status
from duebook.operators.customers import get_manager_assignments, get_manager_districts
from duebook.operators.joins import join_skewed
from duebook.sources.warehouse import Source, Warehouse


def manager_risk_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank managers within each district by the share of their outstanding balance in default, highest first."""
    tables = Warehouse(spark, source)
    portfolios = (
        get_manager_assignments(tables["user_managers"])
        .join(
            aggregate_balance_status(tables["repayments"]).filter(is_active()),
            "user_id",
        )
        .groupBy("manager_id")
        .agg(
            count("*").alias("active_users"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_balances_cents([codes.DEFAULT_DPD]),
        )
    )
    district_window = Window.partitionBy("manager_district")
    default_rate = safe_divide("dpd30_cents", "outstanding_cents")
    rank_window = district_window.orderBy(
        default_rate.desc(), desc("outstanding_cents"), "manager_id"
    )
    return portfolios.join(
        get_manager_districts(tables["managers"]), "manager_id", "left"
    ).select(
        "manager_id",
        "manager_district",
        "active_users",
        "outstanding_cents",
        "dpd30_cents",
        default_rate.alias("dpd30_rate"),
        safe_divide(
            F.sum("dpd30_cents").over(district_window),
            F.sum("outstanding_cents").over(district_window),
        ).alias("district_rate"),
        row_number().over(rank_window).alias("district_rank"),
    )


def manager_tenure_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate defaults by the manager's tenure when credit was granted and their current employment status.

    Customers granted credit before their current manager was hired fall in the ``inherited`` band.
    """
    tables = Warehouse(spark, source)
    grants = (
        tables["users"]
        .filter(isnotnull("auth_on"))
        .select("user_id", "manager_id", "auth_on")
    )
    managers = (
        tables["managers"].select("manager_id", "employed", "hired_on").distinct()
    )
    tenure_days = datediff("auth_on", "hired_on")
    tenure_band = (
        when(tenure_days.isNull(), "unknown")
        .when(tenure_days < 0, "inherited")
        .when(tenure_days < 90, "0-89")
        .when(tenure_days < 365, "90-364")
        .otherwise("365+")
    )
    group_keys = ["employed", "tenure_band"]
    assignments = join_skewed(grants, managers, ["manager_id"]).withColumn(
        "tenure_band", tenure_band
    )
    accounts = with_balance_status(
        assignments.select(*group_keys, "user_id", "manager_id").distinct(),
        tables["repayments"],
    )
    # Count a customer with several managers in the same group only once, under the lowest manager id.
    is_first = (
        row_number().over(
            Window.partitionBy("user_id", *group_keys).orderBy("manager_id")
        )
        == 1
    )
    return (
        accounts.withColumn("is_first", is_first)
        .withColumns(
            {
                name: when(col("is_first"), col(name))
                for name in ("dpd", "outstanding_cents")
            }
        )
        .groupBy(*group_keys)
        .agg(
            count_distinct("manager_id").alias("managers"),
            count_if("is_first").alias("users"),
            *tier_counts([codes.DEFAULT_DPD], "users"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *tier_balances_cents([codes.DEFAULT_DPD]),
        )
        .withColumn("dpd30_rate", safe_divide("dpd30_users", "users"))
    )
