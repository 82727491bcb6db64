"""Repayment aggregates underlying the manager and product reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from duebook import codes
from duebook.functions.numbers import cents_to_units, to_units
from duebook.operators.balances import aggregate_repayments
from duebook.sources.warehouse import Source, Warehouse

_MAX_COLUMNS = ("dpd", "settled_dpd")
_MIN_COLUMNS = ("first_due_on", "first_created_at")
_AMOUNT_COLUMNS = ("principal", "outstanding")


def repayments_by_user(
    spark: SparkSession, source: Source, *, since: date = date(2017, 7, 1)
) -> DataFrame:
    """Return the order count, maximum days past due, earliest dates and balances per customer."""
    order_totals = aggregate_repayments(
        Warehouse(spark, source)["repayments"], ["user_id", "order_id"], since
    )
    return order_totals.groupBy("user_id").agg(
        count("order_id").alias("orders"),
        *[F.max(name).alias(name) for name in _MAX_COLUMNS],
        *[F.min(name).alias(name) for name in _MIN_COLUMNS],
        *[to_units(F.sum(f"{name}_cents")).alias(name) for name in _AMOUNT_COLUMNS],
    )


def repayments_by_order(
    spark: SparkSession, source: Source, *, since: date = codes.TRACKED_PRODUCT_SINCE
) -> DataFrame:
    """Return the instalment count, maximum days past due, earliest dates and balances per customer and order."""
    totals = aggregate_repayments(
        Warehouse(spark, source)["repayments"], ["user_id", "order_id"], since
    )
    return totals.select(
        "user_id",
        "order_id",
        "instalment_rows",
        *_MAX_COLUMNS,
        *_MIN_COLUMNS,
        *cents_to_units(*_AMOUNT_COLUMNS),
    )
