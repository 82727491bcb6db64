"""Overdue worker-segment customers from the offline channel, with the account manager responsible for follow-up."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook import codes
from duebook.clock import RUN_TIME
from duebook.functions.dates import in_period
from duebook.functions.delinquency import has_reached_tier
from duebook.functions.numbers import cents_to_units
from duebook.functions.rules import has_manager
from duebook.operators.balances import aggregate_repayments
from duebook.operators.customers import (
    aggregate_applicants,
    filter_approved_applications,
    with_manager_details,
)
from duebook.operators.export import with_export_metadata
from duebook.operators.joins import join_skewed
from duebook.sources.tables import output_folder, replace_table
from duebook.sources.warehouse import Source, Warehouse

OVERDUE_TABLE = "overdue_accounts"
OVERDUE_SINCE = date(2017, 6, 1)

# The weekly table covers the white-collar product and three of the vehicle products; the export covers all five.
TABLE_PRODUCTS = (codes.WHITE_COLLAR_PRODUCT, 4040, 4041, 4046)
EXPORT_PRODUCTS = (codes.WHITE_COLLAR_PRODUCT, *codes.VEHICLE_PRODUCTS)

_MANAGER_COLUMNS = (
    "manager_name",
    "manager_department",
    "manager_district",
    "manager_center",
    "employed",
    "hired_on",
)


def build_overdue_accounts(
    tables: Warehouse,
    since: date = OVERDUE_SINCE,
    products: Sequence[int] = TABLE_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Build the ``overdue_accounts`` DataFrame without writing it."""
    return _get_overdue_worker_accounts(tables, since, products, test_accounts).drop(
        "manager_department", "product_code"
    )


def overdue_accounts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
    since: date = OVERDUE_SINCE,
    products: Sequence[int] = TABLE_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Write ``overdue_accounts``: overdue offline worker-segment customers with their manager and total balance."""
    df = build_overdue_accounts(
        Warehouse(spark, source), since, products, test_accounts
    )
    return replace_table(df, output_folder(spark, output), OVERDUE_TABLE, database)


def overdue_accounts_export(
    spark: SparkSession,
    source: Source,
    *,
    run_time: datetime = RUN_TIME,
    since: date = OVERDUE_SINCE,
    products: Sequence[int] = EXPORT_PRODUCTS,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return overdue offline worker-segment customers for the reporting system, with product and manager department."""
    return with_export_metadata(
        _get_overdue_worker_accounts(
            Warehouse(spark, source), since, products, test_accounts
        ),
        run_time,
    )


def _get_overdue_worker_accounts(
    tables: Warehouse,
    since: date,
    products: Sequence[int],
    test_accounts: Sequence[int],
) -> DataFrame:
    offline_applications = tables["credit_applications"].filter(
        col("channel") == codes.OFFLINE_CHANNEL
    )
    overdue_balances = aggregate_repayments(
        tables["repayments"], ["user_id"], since
    ).filter(has_reached_tier(1))
    accounts = (
        aggregate_applicants(
            filter_approved_applications(
                offline_applications, products, since, test_accounts=test_accounts
            )
        )
        .join(overdue_balances, "user_id")
        .withColumnRenamed("applied_product", "product_code")
        .select(
            "user_id",
            "product_code",
            "first_created_at",
            "dpd",
            *cents_to_units("principal", "outstanding"),
        )
    )
    worker_customers = tables["users"].filter(
        col("user_type").isin(*codes.USER_TYPES_BY_SEGMENT["worker"])
        & has_manager()
        & in_period("base_auth_at", since)
    )
    assigned_accounts = join_skewed(
        worker_customers.select("user_id", "manager_id"), accounts, ["user_id"]
    )
    return with_manager_details(
        assigned_accounts, tables["managers"], _MANAGER_COLUMNS
    ).select("manager_id", *_MANAGER_COLUMNS, *accounts.columns)
