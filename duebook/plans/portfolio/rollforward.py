"""Month-end roll-forward that reconciles opening to closing outstanding principal."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    unix_date,
    zeroifnull,
)

from duebook.functions.dates import is_month_end
from duebook.functions.numbers import sum_where
from duebook.sources.warehouse import Source, Warehouse


def loan_book_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's balance change into new lending, repayments and loans that disappeared or reappeared.

    ``closing = opening + lent - repaid - dropped + returned`` always holds. Each month end is compared with the most
    recent earlier one that has data. Conflicting rows for a loan resolve to the maximum value, and a new loan with a
    null principal uses its balance as the amount lent.
    """
    month_end_snapshots = Warehouse(spark, source)["loan_snapshots"].filter(
        is_month_end("snapshot_date")
    )
    balance = zeroifnull(F.max("outstanding_cents"))
    loans = month_end_snapshots.groupBy(
        "order_id", col("snapshot_date").alias("month_end")
    ).agg(
        balance.alias("balance"),
        coalesce(F.max("principal_cents"), balance).alias("principal"),
    )
    # Each window partition holds one loan, with at most one row per month.
    loan_window = Window.partitionBy("order_id").orderBy("month_end")
    lag_cols = {
        "seen_on": lag("month_end").over(loan_window),
        "seen_balance": lag("balance").over(loan_window),
    }
    amount_aggs = [
        F.sum(name).alias(name) for name in ("balance", "principal", "seen_balance")
    ]
    flows = (
        loans.withColumns(lag_cols)
        .groupBy("month_end", "seen_on")
        .agg(count("*").alias("loans"), *amount_aggs)
    )

    # Unpartitioned windows are safe here: the aggregate has one row per pair of months.
    earlier_months_window = Window.orderBy(unix_date("month_end")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_new = isnull("seen_on")
    is_carried_over = col("seen_on") == col("predecessor")
    monthly_totals = (
        flows.withColumn("predecessor", F.max("month_end").over(earlier_months_window))
        .groupBy("month_end")
        .agg(
            _sum_or_zero(is_new, "loans").alias("new_loans"),
            _sum_or_zero(is_new, "principal").alias("lent_cents"),
            _sum_or_zero(
                is_new | is_carried_over,
                coalesce("seen_balance", "principal") - col("balance"),
            ).alias("repaid_cents"),
            _sum_or_zero(is_carried_over, "seen_balance").alias("carried_cents"),
            _sum_or_zero(~is_carried_over, "balance").alias("returned_cents"),
            F.sum("balance").alias("closing_cents"),
        )
        .withColumn(
            "opening_cents",
            lag("closing_cents", default=0).over(Window.orderBy("month_end")),
        )
    )
    dropped_cents = (col("opening_cents") - col("carried_cents")).alias("dropped_cents")
    movement_cols = [
        "new_loans",
        "lent_cents",
        "repaid_cents",
        dropped_cents,
        "returned_cents",
    ]
    return monthly_totals.select(
        "month_end", "opening_cents", *movement_cols, "closing_cents"
    )


def _sum_or_zero(condition: Column, amount: Column | str) -> Column:
    return zeroifnull(sum_where(condition, amount))
