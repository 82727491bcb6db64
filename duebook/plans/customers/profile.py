"""Consolidated risk profile with one row per customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.delinquency import lateness
from duebook.functions.payload import extract_feature_count
from duebook.functions.rules import is_approved, is_real_customer, map_user_segment
from duebook.operators.balances import aggregate_snapshots
from duebook.operators.decisions import filter_checks
from duebook.sources.warehouse import Source, Warehouse


def customer_risk_profile(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each non-test customer's segment, applications, repayment history, exposure and peak multi-lender count.

    Each source is aggregated to one row per customer first, so the joins do not fan out or need another shuffle.
    """
    tables = Warehouse(spark, source)
    customers = tables["users"].filter(is_real_customer())
    profile = customers.groupBy("user_id").agg(
        map_user_segment(F.max("user_type")).alias("segment")
    )
    metric_dfs = [
        tables["credit_applications"]
        .groupBy("user_id")
        .agg(
            count("*").alias("applications"), count_if(is_approved()).alias("approvals")
        ),
        tables["repayments"]
        .groupBy("user_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.max(lateness()).alias("worst_dpd"),
        ),
        aggregate_snapshots(tables.snapshot(run_date)).select(
            "user_id", col("dpd").alias("current_dpd"), "outstanding_cents"
        ),
        filter_checks(tables["decision_log"])
        .groupBy("user_id")
        .agg(F.max(extract_feature_count(codes.HITS_12M)).alias("peak_hits_12m")),
    ]
    for metric_df in metric_dfs:
        profile = profile.join(metric_df, "user_id", "left")
    return profile.fillna(0, ["applications", "approvals", "orders"])
