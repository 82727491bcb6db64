"""Volume and delinquency reports for a single loan product.

All four reports cover the same population: approved orders that have instalments and belong to a non-test customer
with an organization. A customer in two organizations is counted in both.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook import codes
from duebook.functions.dates import format_month, truncate_to_month
from duebook.functions.numbers import (
    cents_to_units,
    format_percent,
    multiply_cents,
    to_units,
    to_whole_units,
)
from duebook.operators.balances import aggregate_repayments
from duebook.operators.joins import count_duplicates, join_skewed
from duebook.operators.orders import (
    ORDER_AMOUNT_COLUMNS,
    ORDER_COUNT_COLUMNS,
    get_customer_regions,
    aggregate_delinquency_by_region,
    build_order_facts,
    filter_product_orders,
)
from duebook.operators.ranking import sort_salted
from duebook.sources.schemas import REGION_LEVELS
from duebook.sources.warehouse import Source, Warehouse


def product_delinquency_rates(
    spark: SparkSession,
    source: Source,
    *,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return a single row with the product's 1, 7 and 30 day delinquency rates, by open order count and by amount."""
    region_totals = _get_product_delinquency_by_region(
        Warehouse(spark, source), product_line, since, test_accounts
    )
    measures = [
        *ORDER_COUNT_COLUMNS,
        *[f"{name}_cents" for name in ORDER_AMOUNT_COLUMNS],
    ]
    count_metrics, amount_metrics = [], []
    for tier in codes.OVERDUE_TIERS:
        orders_col = f"dpd{tier}_orders"
        amount_col = f"dpd{tier}_amount"
        count_metrics += [
            orders_col,
            format_percent(orders_col, "active_orders").alias(f"dpd{tier}_order_pct"),
        ]
        amount_metrics += [
            to_whole_units(f"{amount_col}_cents").alias(amount_col),
            format_percent(f"{amount_col}_cents", "outstanding_cents").alias(
                f"{amount_col}_pct"
            ),
        ]
    return region_totals.agg(*[F.sum(name).alias(name) for name in measures]).select(
        "orders",
        "active_orders",
        *count_metrics,
        *[
            to_whole_units(f"{name}_cents").alias(name)
            for name in ("principal", "outstanding")
        ],
        *amount_metrics,
    )


def product_delinquency_by_org(
    spark: SparkSession,
    source: Source,
    *,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return the product's overdue order counts and amounts per order date and organization.

    The rows sum to the totals in ``product_delinquency_rates``.
    """
    region_totals = _get_product_delinquency_by_region(
        Warehouse(spark, source), product_line, since, test_accounts
    )
    return region_totals.select(
        "order_date",
        *REGION_LEVELS,
        *ORDER_COUNT_COLUMNS,
        *cents_to_units(*ORDER_AMOUNT_COLUMNS),
    )


def product_orders_by_region(
    spark: SparkSession,
    source: Source,
    *,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    start: datetime = datetime(2018, 7, 1),
    end: datetime = datetime(2018, 7, 31),
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return a period's orders sorted by date, with days past due, balances and the customer's organization.

    ``start`` and ``end`` are inclusive timestamp bounds and apply to both orders and instalments.
    """
    tables = Warehouse(spark, source)
    orders = filter_product_orders(
        tables["loan_orders"], product_line, start, end, test_accounts
    )
    order_facts = build_order_facts(
        orders, tables["repayments"], tables["user_orgs"], start, end
    ).select(
        "order_date",
        *REGION_LEVELS,
        "user_id",
        "order_id",
        "dpd",
        *cents_to_units("principal", "outstanding"),
    )
    return sort_salted(order_facts, "order_date")


def product_monthly_volume(
    spark: SparkSession,
    source: Source,
    *,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
    pad_month: bool = False,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return principal lent per month, sorted lexicographically by month label.

    Set ``pad_month`` to zero-pad the month so that the order is chronological.
    """
    tables = Warehouse(spark, source)
    orders = filter_product_orders(
        tables["loan_orders"], product_line, since, test_accounts=test_accounts
    )
    order_principal = aggregate_repayments(
        tables["repayments"], ["order_id"], since
    ).select("order_id", "principal_cents")
    membership_counts = count_duplicates(
        get_customer_regions(tables["user_orgs"]).select("user_id")
    )
    return (
        join_skewed(
            orders.select("order_id", "user_id", "order_date"),
            order_principal,
            ["order_id"],
        )
        .groupBy("user_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("principal_cents").alias("principal_cents"))
        .join(membership_counts, "user_id")
        .groupBy("month")
        .agg(
            to_units(F.sum(multiply_cents("principal_cents", "copies"))).alias(
                "principal"
            )
        )
        .withColumn("month", format_month(col("month"), padded=pad_month))
        .orderBy("month")
    )


def _get_product_delinquency_by_region(
    tables: Warehouse, product_line: int, since: date, test_accounts: Sequence[int]
) -> DataFrame:
    orders = filter_product_orders(
        tables["loan_orders"], product_line, since, test_accounts=test_accounts
    )
    return aggregate_delinquency_by_region(
        orders, tables["repayments"], tables["user_orgs"], since
    )
