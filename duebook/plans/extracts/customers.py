"""Customer and credit line extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_day, in_trailing_days
from duebook.functions.numbers import cents_to_units, to_units
from duebook.functions.rules import is_real_customer
from duebook.operators.balances import aggregate_repayments
from duebook.operators.customers import segment_users, with_manager_details
from duebook.sources.schemas import ORG_LEVELS
from duebook.sources.warehouse import Source, Warehouse


def real_customers(
    spark: SparkSession,
    source: Source,
    *,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS
) -> DataFrame:
    """Return the customer table, excluding test accounts."""
    return Warehouse(spark, source)["users"].filter(is_real_customer(test_accounts))


def segmented_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose user type maps to a segment, along with that segment."""
    return segment_users(Warehouse(spark, source)["users"]).select(
        "user_id", "user_type", "segment"
    )


def sales_customer_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's manager and grant date, with columns renamed to match the sales schema."""
    column_mapping = {
        "manager_id": "account_manager_id",
        "user_id": "customer_id",
        "auth_on": "granted_on",
    }
    return Warehouse(spark, source)["users"].select(
        *[col(old).alias(new) for old, new in column_mapping.items()]
    )


def available_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's credit limit, used credit and available credit, in currency units."""
    available = to_units(col("credit_limit_cents") - col("used_credit_cents")).alias(
        "available_credit"
    )
    return Warehouse(spark, source)["users"].select(
        "user_id", *cents_to_units("credit_limit", "used_credit"), available
    )


def customers_over_limit(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose used credit exceeds their limit."""
    over_limit = Warehouse(spark, source)["users"].filter(
        col("used_credit_cents") > col("credit_limit_cents")
    )
    return over_limit.select(
        "user_id", "manager_id", "used_credit_cents", "credit_limit_cents"
    )


def credit_by_organization(spark: SparkSession, source: Source) -> DataFrame:
    """Sum credit limits and used credit per lowest-level organization unit."""
    totals = [
        F.sum(name).alias(name) for name in ("credit_limit_cents", "used_credit_cents")
    ]
    return Warehouse(spark, source)["users"].groupBy(*ORG_LEVELS).agg(*totals)


def organization_chart(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct organization paths in the customer table, including misspelt ones."""
    return Warehouse(spark, source)["users"].select(*ORG_LEVELS).distinct()


def customer_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sales system assignment with its manager's details, which are null for unknown managers."""
    tables = Warehouse(spark, source)
    detail_cols = ["manager_name", "manager_center", "employed"]
    return with_manager_details(
        tables["user_managers"], tables["managers"], detail_cols
    ).select("user_id", "manager_id", *detail_cols)


def credit_line_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return borrowing totals for every customer with a credit line; totals are null if the line was never used."""
    tables = Warehouse(spark, source)
    credit_lines = (
        tables["credit_limits"]
        .groupBy("user_id")
        .agg(F.min("base_auth_at").alias("base_auth_at"))
    )
    activity = credit_lines.join(
        aggregate_repayments(tables["repayments"], ["user_id"], since=None),
        "user_id",
        "left",
    )
    return activity.select(
        *credit_lines.columns,
        "first_created_at",
        *cents_to_units("principal", "outstanding")
    )


def grant_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer rows by the number of calendar days between the base credit and the credit grant."""
    delay_days = datediff("auth_on", truncate_to_day("base_auth_at")).alias("days")
    return (
        Warehouse(spark, source)["users"]
        .groupBy(delay_days)
        .agg(count("*").alias("customer_rows"))
    )


def credits_booked_late(spark: SparkSession, source: Source) -> DataFrame:
    """Return base credits booked after their grant date, which moves them to a later scorecard cohort."""
    credit_dates = Warehouse(spark, source)["users"].select(
        "user_id",
        truncate_to_day("base_auth_at").alias("granted_on"),
        truncate_to_day("base_auth_date").alias("booked_on"),
    )
    return credit_dates.filter(col("booked_on") > col("granted_on"))


def recent_grants(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    days: int = 7,
    include_today: bool = False
) -> DataFrame:
    """Return credit grants from the last ``days`` full days."""
    is_recent = in_trailing_days("auth_at", run_date, days, include_today=include_today)
    return Warehouse(spark, source)["credit_grants"].filter(is_recent)
