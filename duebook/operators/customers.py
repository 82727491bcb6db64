"""Base customer populations for the reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from duebook import codes
from duebook.functions.dates import truncate_to_day, in_period
from duebook.functions.rules import (
    has_manager,
    is_approved,
    is_real_customer,
    reclassify_product,
    map_user_segment,
)
from duebook.operators.joins import join_skewed


def filter_approved_applications(
    applications: DataFrame,
    products: Sequence[int],
    since: date,
    until: date | None = None,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Keep approved loan applications for the given products created in the period, excluding test accounts."""
    return applications.filter(
        is_approved()
        & is_real_customer(test_accounts)
        & col("product_code").isin(*products)
        & col("credit_type").isin(*codes.LOAN_CREDIT_TYPES)
        & in_period("created_at", since, until)
    )


def aggregate_applicants(applications: DataFrame) -> DataFrame:
    """Return each customer's highest ``applied_product`` and earliest ``applied_at``, possibly from different rows."""
    return applications.groupBy("user_id").agg(
        F.max("product_code").alias("applied_product"),
        F.min("created_at").alias("applied_at"),
    )


def with_reported_product(
    cohort: DataFrame, max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS
) -> DataFrame:
    """Add ``gap_days`` (from ``base_auth_at`` to ``applied_at``) and the ``product_code`` reclassified by that gap."""
    gap_days = datediff(truncate_to_day("applied_at"), truncate_to_day("base_auth_at"))
    product_code = reclassify_product(col("applied_product"), gap_days, max_gap_days)
    return cohort.withColumns({"gap_days": gap_days, "product_code": product_code})


def segment_users(
    users: DataFrame,
    segments: Mapping[str, Sequence[int]] = codes.USER_TYPES_BY_SEGMENT,
) -> DataFrame:
    """Map ``user_type`` to a ``segment`` column, dropping rows with an unmapped type."""
    mapped_types = [user_type for types in segments.values() for user_type in types]
    user_type = col("user_type")
    return users.filter(user_type.isin(mapped_types)).withColumn(
        "segment", map_user_segment(user_type, segments)
    )


def get_credited_profiles(users: DataFrame, since: date) -> DataFrame:
    """Return segmented users granted a base credit on or after ``since``, with its booking date as ``cohort_date``."""
    credited_users = users.filter(in_period("base_auth_at", since))
    return segment_users(credited_users).withColumn(
        "cohort_date", truncate_to_day("base_auth_date")
    )


def count_base_approvals(applications: DataFrame, since: date) -> DataFrame:
    """Count each customer's base credit ``approvals`` in the reported business type on or after ``since``."""
    approved = applications.filter(
        is_approved()
        & (col("business_type") == codes.REPORTED_BUSINESS)
        & col("credit_type").isin(*codes.BASE_CREDIT_TYPES)
        & in_period("created_at", since)
    )
    return approved.groupBy("user_id").agg(count("*").alias("approvals"))


def with_manager_details(
    df: DataFrame, managers: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Left join ``detail_cols`` from ``managers``. Unknown managers get nulls; duplicate manager rows fan out."""
    return join_skewed(
        df, managers.select("manager_id", *detail_cols), ["manager_id"], "left"
    )


def get_manager_assignments(user_managers: DataFrame) -> DataFrame:
    """Return the distinct (customer, manager) assignments from the sales system."""
    return (
        user_managers.filter(has_manager()).select("user_id", "manager_id").distinct()
    )


def get_manager_districts(managers: DataFrame) -> DataFrame:
    """Return one ``manager_district`` per manager, taking the maximum if their rows conflict."""
    return managers.groupBy("manager_id").agg(
        F.max("manager_district").alias("manager_district")
    )
