"""Customer retention by first-loan cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, isnotnull

from duebook.functions.dates import calendar_month_diff, truncate_to_month
from duebook.functions.numbers import safe_divide
from duebook.functions.rules import is_loan, is_real_customer
from duebook.sources.warehouse import Source, Warehouse


def repeat_borrowing_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return borrower counts, loan volume and retention by cohort month and months since the first loan."""
    loans = (
        Warehouse(spark, source)["loan_orders"]
        .filter(is_loan() & is_real_customer() & isnotnull("created_at"))
        .select("order_id", "user_id", "created_at", "amount_cents")
        .distinct()
    )
    customer_months = (
        loans.groupBy("user_id", truncate_to_month("created_at").alias("month"))
        .agg(count("*").alias("orders"), F.sum("amount_cents").alias("amount_cents"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_activity = customer_months.groupBy(
        "cohort_month",
        calendar_month_diff("month", "cohort_month").alias("months_since"),
    ).agg(
        count("*").alias("borrowing_users"),
        F.sum("orders").alias("orders"),
        F.sum("amount_cents").alias("amount_cents"),
    )
    # Every cohort member borrows in month 0, so that month's borrower count is the cohort size.
    cohort_users = first("borrowing_users").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "borrowing_users",
        "orders",
        "amount_cents",
    ).withColumn("retention", safe_divide("borrowing_users", "cohort_users"))
