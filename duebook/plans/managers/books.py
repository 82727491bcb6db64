"""Customer and order listings for selected account managers.

Source rows are not deduplicated: a customer or manager with duplicate rows is listed once per row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from duebook.clock import RUN_DATE
from duebook.functions.dates import in_period, in_trailing_days
from duebook.functions.delinquency import has_reached_tier
from duebook.functions.numbers import cents_to_units
from duebook.operators.balances import aggregate_repayments
from duebook.operators.customers import with_manager_details
from duebook.operators.joins import can_broadcast, join_many_to_many, join_skewed
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse

_MANAGER_COLUMNS = ("manager_name", "manager_district", "manager_center", "employed")
_AMOUNT_COLUMNS = ("principal", "outstanding")


def manager_overdue_orders(
    spark: SparkSession,
    source: Source,
    *,
    manager_ids: Sequence[int] = (22647,),
    since: date = date(2018, 3, 1),
) -> DataFrame:
    """Return overdue orders of the given managers' customers, using grants and instalments from ``since`` onwards."""
    return _get_overdue_accounts(
        Warehouse(spark, source),
        manager_ids,
        since,
        ["user_id", "order_id"],
        [*_MANAGER_COLUMNS, "hired_on"],
    )


def manager_overdue_customers(
    spark: SparkSession,
    source: Source,
    *,
    manager_ids: Sequence[int] = (22978, 22414, 22691),
    since: date = date(2017, 9, 1),
) -> DataFrame:
    """Return the managers' overdue customers and total balances, using grants and instalments from ``since`` onwards."""
    return _get_overdue_accounts(
        Warehouse(spark, source), manager_ids, since, ["user_id"], _MANAGER_COLUMNS
    )


def manager_customer_book(
    spark: SparkSession,
    source: Source,
    *,
    manager_id: int = 22357,
    credited_since: date = date(2017, 10, 1),
    loans_since: date = date(2018, 4, 1),
) -> DataFrame:
    """Return all of a manager's borrowers with their current and historical days past due and their balances."""
    tables = Warehouse(spark, source)
    in_portfolio = (col("manager_id") == manager_id) & in_period(
        "base_auth_at", credited_since
    )
    portfolio = tables["users"].filter(in_portfolio).select("user_id", "manager_id")
    accounts = _with_repayment_totals(
        portfolio, tables, ["user_id"], loans_since, _MANAGER_COLUMNS
    )
    return accounts.select(
        "manager_id",
        *_MANAGER_COLUMNS,
        "user_id",
        "first_created_at",
        "dpd",
        "settled_dpd",
        *_AMOUNT_COLUMNS,
    )


def manager_recent_approvals(
    spark: SparkSession,
    source: Source,
    *,
    manager_id: int = 25242,
    run_date: date = RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Return a manager's customers who were granted credit on the run date or in the ``days`` before it."""
    tables = Warehouse(spark, source)
    portfolio = tables["user_managers"].filter(col("manager_id") == manager_id)
    recent_approvals = tables["users"].filter(
        in_trailing_days("auth_on", run_date, days, include_today=True)
    )
    return join_skewed(
        portfolio, recent_approvals.select("user_id", "auth_on").distinct(), ["user_id"]
    )


def customer_manager_lookup(
    spark: SparkSession, source: Source, *, user_id: int = 32258119
) -> DataFrame:
    """Return the account manager or managers assigned to a customer in the sales system."""
    return Warehouse(spark, source)["user_managers"].filter(col("user_id") == user_id)


def _get_overdue_accounts(
    tables: Warehouse,
    manager_ids: Sequence[int],
    since: date,
    keys: Sequence[str],
    manager_columns: Sequence[str],
) -> DataFrame:
    assignments = tables["user_managers"].filter(
        col("manager_id").isin(list(manager_ids))
    )
    grants = (
        tables["credit_grants"].filter(in_period("auth_at", since)).select("user_id")
    )
    accounts = _with_repayment_totals(
        join_many_to_many(grants, assignments, ["user_id"]),
        tables,
        keys,
        since,
        manager_columns,
    )
    return accounts.filter(has_reached_tier(1)).select(
        "manager_id",
        *manager_columns,
        *keys,
        "first_created_at",
        "dpd",
        *_AMOUNT_COLUMNS,
    )


def _with_repayment_totals(
    portfolio: DataFrame,
    tables: Warehouse,
    keys: Sequence[str],
    since: date,
    manager_columns: Sequence[str],
) -> DataFrame:
    """Join each ``portfolio`` row to its ``manager_columns`` and its customer's repayment totals grouped by ``keys``.

    A portfolio is usually a tiny fraction of all customers. It is materialized to get its actual size and, if small
    enough, broadcast in a semi join that filters the instalments as they are scanned.
    """
    portfolio = materialize(
        with_manager_details(portfolio, tables["managers"], manager_columns)
    )
    instalments = tables["repayments"]
    if can_broadcast(portfolio.select("user_id")):
        instalments = instalments.join(
            broadcast(portfolio.select("user_id")), "user_id", "left_semi"
        )
    totals = aggregate_repayments(instalments, keys, since)
    return join_many_to_many(
        totals.select(
            *keys,
            "first_created_at",
            "dpd",
            "settled_dpd",
            *cents_to_units(*_AMOUNT_COLUMNS),
        ),
        portfolio,
        ["user_id"],
    )
