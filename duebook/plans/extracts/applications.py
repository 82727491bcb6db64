"""Credit application extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from duebook import codes
from duebook.clock import CUTOFF
from duebook.functions.rules import is_approved, is_newly_approved
from duebook.operators.customers import segment_users
from duebook.operators.joins import join_skewed
from duebook.plans.portfolio.summary import approved_cohort
from duebook.sources.warehouse import Source, Warehouse


def product_applications(
    spark: SparkSession,
    source: Source,
    *,
    products: Sequence[int] = codes.VEHICLE_PRODUCTS,
) -> DataFrame:
    """Return all applications for the given products."""
    return Warehouse(spark, source)["credit_applications"].filter(
        col("product_code").isin(*products)
    )


def product_reclassifications(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = CUTOFF,
    max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS,
) -> DataFrame:
    """Count distinct customers by the product applied for and the product assigned in the portfolio report."""
    cohort = approved_cohort(spark, source, cutoff=cutoff, max_gap_days=max_gap_days)
    return cohort.groupBy("applied_product", "product_code").agg(
        count_distinct("user_id").alias("users")
    )


def application_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Count applications per product and stage; the stage is null where the state is unknown."""
    stage = (
        when(is_newly_approved(), "approved")
        .when(is_approved(), "past_approval")
        .when(~is_approved(), "not_approved")
    )
    applications = Warehouse(spark, source)["credit_applications"]
    return applications.groupBy("product_code", stage.alias("stage")).agg(
        count("*").alias("applications")
    )


def approvals_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count approved and unapproved applications per channel, excluding those with a null ``user_id``."""
    outcomes = {"approved": is_approved(), "not_approved": ~is_approved()}
    counts = [
        count(when(condition, col("user_id"))).alias(name)
        for name, condition in outcomes.items()
    ]
    return (
        Warehouse(spark, source)["credit_applications"].groupBy("channel").agg(*counts)
    )


def application_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count applications per channel, with a non-null count for each column that the reports filter on."""
    filter_cols = ("user_id", "product_code", "state", "credit_type", "created_at")
    non_null_counts = [count(name).alias(f"with_{name}") for name in filter_cols]
    applications = Warehouse(spark, source)["credit_applications"]
    return applications.groupBy("channel").agg(
        count("*").alias("applications"), *non_null_counts
    )


def applicants_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct applicants per product."""
    applications = Warehouse(spark, source)["credit_applications"]
    return applications.groupBy("product_code").agg(
        count_distinct("user_id").alias("applicants")
    )


def product_lifetimes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last application timestamps and the highest state per product and channel."""
    return (
        Warehouse(spark, source)["credit_applications"]
        .groupBy("product_code", "channel")
        .agg(
            F.min("created_at").alias("first_applied_at"),
            F.max("created_at").alias("last_applied_at"),
            F.max("state").alias("furthest_state"),
        )
    )


def segment_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Join approved applications to customer segments; a customer appears once per approval."""
    tables = Warehouse(spark, source)
    user_segments = (
        segment_users(tables["users"]).select("user_id", "segment").distinct()
    )
    approvals = (
        tables["credit_applications"]
        .filter(is_approved())
        .select("user_id", "application_id", "product_code")
    )
    return join_skewed(approvals, user_segments, ["user_id"])


def applications_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency distribution of application counts per customer."""
    applications = Warehouse(spark, source)["credit_applications"].filter(
        isnotnull("user_id")
    )
    customer_counts = applications.groupBy("user_id").agg(
        count("*").alias("applications")
    )
    return customer_counts.groupBy("applications").agg(count("*").alias("users"))
