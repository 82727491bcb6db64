"""Conversion from a customer's first application to their first loan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, isnotnull, when

from duebook.functions.dates import truncate_to_day, truncate_to_month
from duebook.functions.rules import (
    is_credit_request,
    is_approved,
    is_loan,
    is_real_customer,
)
from duebook.sources.warehouse import Source, Warehouse


def approval_to_first_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Report approvals, borrowers and days from approval to first loan, by month of first application."""
    tables = Warehouse(spark, source)
    applicants_df = (
        tables["credit_applications"]
        .filter(is_credit_request() & is_real_customer() & isnotnull("created_at"))
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("applied_at"),
            F.min(when(is_approved(), col("created_at"))).alias("approved_at"),
        )
    )
    # The wait is measured in whole days, so each customer's latest loan per day is enough. This bounds join fan-out.
    daily_loans_df = (
        tables["loan_orders"]
        .filter(is_loan())
        .groupBy("user_id", truncate_to_day("created_at").alias("order_date"))
        .agg(F.max("created_at").alias("ordered_at"))
    )
    wait_days = when(
        col("ordered_at") >= col("approved_at"),
        datediff("order_date", truncate_to_day("approved_at")),
    )
    return (
        applicants_df.join(daily_loans_df, "user_id", "left")
        .groupBy("user_id", "applied_at", "approved_at")
        .agg(F.min(wait_days).alias("wait"))
        .groupBy(truncate_to_month("applied_at").alias("apply_month"))
        .agg(
            count("*").alias("applicants"),
            count("approved_at").alias("approved_users"),
            count("wait").alias("borrowers"),
            *[
                count_if(col("wait") <= days).alias(f"borrowers_{days}d")
                for days in (7, 30)
            ],
            avg("wait").alias("mean_wait_days"),
        )
    )
