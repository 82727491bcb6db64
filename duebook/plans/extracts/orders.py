"""Loan order extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, hour, isnull, lit, month

from duebook import codes
from duebook.functions.dates import truncate_to_day
from duebook.functions.delinquency import is_active, has_reached_tier
from duebook.functions.numbers import (
    cents_to_units,
    format_percent,
    safe_divide,
    rounded_ratio,
    to_whole_units,
)
from duebook.functions.rules import is_approved, is_loan
from duebook.operators.balances import aggregate_balance_status
from duebook.operators.customers import get_manager_assignments
from duebook.operators.joins import (
    find_hot_keys,
    find_hot_join_keys,
    join_many_to_many,
    join_skewed,
)
from duebook.operators.orders import (
    get_customer_regions,
    build_order_facts,
    filter_product_orders,
    with_product_line,
)
from duebook.operators.ranking import sort_salted
from duebook.sources.schemas import REGION_LEVELS
from duebook.sources.warehouse import Source, Warehouse


def product_order_ledger(
    spark: SparkSession,
    source: Source,
    *,
    product_line: int = codes.TRACKED_PRODUCT_LINE,
    since: date = codes.TRACKED_PRODUCT_SINCE,
) -> DataFrame:
    """Return the detail rows underlying a product's delinquency rates and monthly volume."""
    tables = Warehouse(spark, source)
    orders = filter_product_orders(tables["loan_orders"], product_line, since)
    facts = build_order_facts(orders, tables["repayments"], tables["user_orgs"], since)
    amounts = cents_to_units("principal", "outstanding")
    return facts.select(
        "order_id", "user_id", "order_date", *REGION_LEVELS, "dpd", *amounts
    )


def overdue_rate_by_product_line(
    spark: SparkSession, source: Source, *, tier: int = 1
) -> DataFrame:
    """Return the share of open orders at or past an overdue tier per product line, as a formatted percentage."""
    tables = Warehouse(spark, source)
    open_orders = aggregate_balance_status(tables["repayments"], ["order_id"]).filter(
        is_active()
    )
    return (
        with_product_line(open_orders, tables["loan_orders"])
        .groupBy("product_line")
        .agg(
            count("*").alias("active_orders"),
            count_if(has_reached_tier(tier)).alias("overdue_orders"),
        )
        .withColumn("overdue_pct", format_percent("overdue_orders", "active_orders"))
    )


def irregular_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return approved orders with a null or non-positive amount, a null ``user_id`` or a null ``created_at``."""
    is_incomplete = isnull("amount_cents") | isnull("user_id") | isnull("created_at")
    return Warehouse(spark, source)["loan_orders"].filter(
        is_approved() & ((col("amount_cents") <= 0) | is_incomplete)
    )


def loans_with_district(spark: SparkSession, source: Source) -> DataFrame:
    """Join loans of all product lines to each of their customer's districts, dropping loans with no match."""
    tables = Warehouse(spark, source)
    loans = (
        tables["loan_orders"]
        .filter(is_loan())
        .select("user_id", "order_id", "product_line", "amount_cents")
    )
    districts = (
        get_customer_regions(tables["user_orgs"])
        .select("user_id", "district")
        .distinct()
    )
    return join_skewed(loans, districts, ["user_id"])


def overdue_loan_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the overdue orders of assigned customers, joined to their product line and each responsible manager."""
    tables = Warehouse(spark, source)
    overdue = aggregate_balance_status(
        tables["repayments"], ["user_id", "order_id"]
    ).filter(has_reached_tier(1))
    product_lines = tables["loan_orders"].select("order_id", "product_line").distinct()
    assignments = get_manager_assignments(tables["user_managers"])
    manager_names = tables["managers"].select("manager_id", "manager_name")
    # Detect hot keys on the source tables, so skew detection does not recompute the upstream joins.
    hot_user_keys = find_hot_join_keys(
        tables["repayments"].filter(has_reached_tier(1)),
        tables["user_managers"],
        ["user_id"],
    )
    hot_manager_keys = find_hot_keys(tables["user_managers"], ["manager_id"])
    assigned_orders = join_many_to_many(
        overdue.join(product_lines, "order_id", "left"),
        assignments,
        ["user_id"],
        hot_user_keys,
    )
    enriched_orders = join_skewed(
        assigned_orders,
        manager_names.distinct(),
        ["manager_id"],
        "left",
        hot_manager_keys,
    )
    return enriched_orders.select(
        "order_id",
        "product_line",
        "user_id",
        "manager_id",
        "manager_name",
        "dpd",
        "outstanding_cents",
    )


def order_journal(spark: SparkSession, source: Source) -> DataFrame:
    """Return all loan orders sorted by ``created_at``, nulls first."""
    return sort_salted(
        Warehouse(spark, source)["loan_orders"], "created_at", "order_id"
    )


def disbursement_entries(
    spark: SparkSession, source: Source, *, account: str = "loans_receivable"
) -> DataFrame:
    """Return one general ledger debit entry per loan."""
    entry_cols = [lit(account).alias("account"), lit("debit").alias("side")]
    return _get_unique_loans(Warehouse(spark, source)).select(
        "order_id", "posted_on", *entry_cols, "amount_cents"
    )


def order_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build each order's document label, ``<product line>/<year>/<order>``; the label is null if any part is null."""
    parts = (col("product_line"), F.year("created_at"), col("order_id"))
    product_line, year, order_id = [part.cast("string") for part in parts]
    label = concat(product_line, lit("/"), year, lit("/"), order_id).alias(
        "order_label"
    )
    return Warehouse(spark, source)["loan_orders"].select("order_id", label)


def lending_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loan count and amount lent per calendar year and month, across all product lines."""
    order_date = truncate_to_day("created_at")
    return _aggregate_loans_by(
        Warehouse(spark, source),
        F.year(order_date).alias("year"),
        month(order_date).alias("month"),
    )


def lending_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loan count and amount lent per hour of the day."""
    return _aggregate_loans_by(
        Warehouse(spark, source), hour("created_at").alias("hour")
    )


def average_loan_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount lent in whole currency units and the mean loan rounded to the cent, per product line."""
    product_totals = _aggregate_loans_by(Warehouse(spark, source), col("product_line"))
    mean_loan = rounded_ratio("amount_cents", 100 * col("loans"), 2).cast("double")
    return product_totals.select(
        "product_line",
        "loans",
        to_whole_units("amount_cents").alias("lent"),
        mean_loan.alias("mean_loan"),
    )


def order_approval_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of approved orders per product line, excluding orders with a null state."""
    approved_percent = safe_divide(100 * count_if(is_approved()), count("state")).alias(
        "approved_percent"
    )
    return (
        Warehouse(spark, source)["loan_orders"]
        .groupBy("product_line")
        .agg(approved_percent)
    )


def _get_unique_loans(tables: Warehouse) -> DataFrame:
    """Deduplicate loans on the ledger key (order, date, amount), keeping the earliest time and highest product line."""
    loans = tables["loan_orders"].filter(is_loan())
    return loans.groupBy(
        "order_id", truncate_to_day("created_at").alias("posted_on"), "amount_cents"
    ).agg(
        F.min("created_at").alias("created_at"),
        F.max("product_line").alias("product_line"),
    )


def _aggregate_loans_by(tables: Warehouse, *keys: Column) -> DataFrame:
    return (
        _get_unique_loans(tables)
        .groupBy(*keys)
        .agg(count("*").alias("loans"), F.sum("amount_cents").alias("amount_cents"))
    )
