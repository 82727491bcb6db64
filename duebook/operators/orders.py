"""Enrich loan orders with their product line, organization and repayment state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from duebook import codes
from duebook.functions.dates import truncate_to_day, in_period
from duebook.functions.delinquency import is_active, has_reached_tier, tier_counts
from duebook.functions.numbers import sum_where, multiply_cents
from duebook.functions.rules import is_loan, is_real_customer
from duebook.operators.balances import aggregate_repayments
from duebook.operators.joins import count_duplicates, join_many_to_many, join_skewed
from duebook.sources.schemas import REGION_LEVELS

ORDER_COUNT_COLUMNS = (
    "orders",
    "active_orders",
    *[f"dpd{tier}_orders" for tier in codes.OVERDUE_TIERS],
)
ORDER_AMOUNT_COLUMNS = (
    "principal",
    "outstanding",
    *[f"dpd{tier}_amount" for tier in codes.OVERDUE_TIERS],
)


def filter_product_orders(
    orders_df: DataFrame,
    product_line: int,
    start_date: date,
    end_date: date | None = None,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
) -> DataFrame:
    """Return one product line's loans placed in the period, excluding test accounts, and add ``order_date``."""
    is_in_scope = (
        is_loan()
        & is_real_customer(test_accounts)
        & (col("product_line") == product_line)
    )
    return orders_df.filter(
        is_in_scope & in_period("created_at", start_date, end_date)
    ).withColumn("order_date", truncate_to_day("created_at"))


def get_customer_regions(user_orgs_df: DataFrame) -> DataFrame:
    """Select the region columns of ``user_orgs``, renaming the join key to ``user_id`` to match the other tables."""
    return user_orgs_df.select(col("org_user_id").alias("user_id"), *REGION_LEVELS)


def with_product_line(loans_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add each order's maximum ``product_line``, or null if unmatched. ``loans_df`` has one row per order."""
    product_lines_df = orders_df.groupBy("order_id").agg(
        F.max("product_line").alias("product_line")
    )
    return loans_df.join(product_lines_df, "order_id", "left")


def build_order_facts(
    orders_df: DataFrame,
    repayments_df: DataFrame,
    user_orgs_df: DataFrame,
    start_date: date,
    end_date: date | None = None,
) -> DataFrame:
    """Join each order row to the order's repayment totals and the ordering customer's organization rows.

    Totals are aggregated by customer and order but joined on the order alone, so an order whose instalments reference
    two customers yields two rows. Orders with no instalments in the period or no organization are dropped.
    """
    totals_df = aggregate_repayments(
        repayments_df, ["user_id", "order_id"], start_date, end_date
    )
    balances_df = totals_df.select(
        "order_id", "dpd", "principal_cents", "outstanding_cents"
    )
    order_keys_df = orders_df.select("order_date", "user_id", "order_id")
    # Both sides are shuffled solely for the second join, so AQE can split the partition of a skewed order.
    return join_many_to_many(
        order_keys_df, get_customer_regions(user_orgs_df), ["user_id"]
    ).join(balances_df, "order_id")


def aggregate_delinquency_by_region(
    orders_df: DataFrame,
    repayments_df: DataFrame,
    user_orgs_df: DataFrame,
    start_date: date,
) -> DataFrame:
    """Aggregate the order facts (see ``build_order_facts``) by day and organization.

    The metrics are ``ORDER_COUNT_COLUMNS`` and ``ORDER_AMOUNT_COLUMNS`` (as ``<name>_cents``). Both sides are
    pre-aggregated per order before the join, which avoids a distinct count and turns duplicate rows into a weight.
    """
    group_cols = ["order_date", *REGION_LEVELS]
    regions_df = count_duplicates(get_customer_regions(user_orgs_df))
    order_weights_df = (
        join_skewed(
            orders_df.select("order_date", "user_id", "order_id"),
            regions_df,
            ["user_id"],
        )
        .groupBy("order_id", *group_cols)
        .agg(F.sum("copies").alias("copies"))
    )
    order_totals_df = (
        aggregate_repayments(repayments_df, ["user_id", "order_id"], start_date)
        .groupBy("order_id")
        .agg(
            bool_or(is_active()).alias("is_active"),
            F.max("dpd").alias("dpd"),
            F.sum("principal_cents").alias("principal_cents"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
            *[
                sum_where(has_reached_tier(tier), "outstanding_cents").alias(
                    f"dpd{tier}_amount_cents"
                )
                for tier in codes.OVERDUE_TIERS
            ],
        )
    )
    return (
        order_weights_df.join(order_totals_df, "order_id")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("orders"),
            count_if("is_active").alias("active_orders"),
            *tier_counts(codes.OVERDUE_TIERS, "orders"),
            *[
                F.sum(multiply_cents(f"{name}_cents", "copies")).alias(f"{name}_cents")
                for name in ORDER_AMOUNT_COLUMNS
            ],
        )
    )
