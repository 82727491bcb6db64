"""Customer arrears history, reconstructed from instalments.

Each late instalment is represented as a date range, which is never exploded into daily rows. Ranges are first
aggregated to one row per customer and calendar day, so every window partition here is bounded by the number of
calendar days, regardless of how many instalments a customer has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from duebook.functions.delinquency import lateness
from duebook.operators.joins import union_by_name


def get_overdue_periods(repayments: DataFrame, until: date = date.max) -> DataFrame:
    """Return each late instalment's customer, order and overdue ``first_day`` and ``last_day``, capped at ``until``."""
    days_late = least(lateness(), datediff(lit(until), "due_on"))
    late_instalments = repayments.filter(
        isnotnull("user_id") & (lateness() >= 1) & (col("due_on") < until)
    )
    return late_instalments.select(
        "user_id",
        "order_id",
        date_add("due_on", 1).alias("first_day"),
        date_add("due_on", days_late).alias("last_day"),
    )


def _deduplicate_periods(periods: DataFrame) -> DataFrame:
    """Keep the longest period per customer and ``first_day``, adding ``covered``, the latest end of earlier periods."""
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_periods = periods.groupBy("user_id", "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return longest_periods.withColumn(
        "covered", F.max("last_day").over(preceding_window)
    )


def assign_spell_numbers(periods: DataFrame) -> DataFrame:
    """Deduplicate periods by customer and ``first_day``, and give overlapping or adjacent ones the same ``spell_no``.

    ``free_days`` is the gap since the previous spell. It is set only on the first period of a spell, and is null for
    the customer's first spell.
    """
    gap_days = datediff("first_day", "covered") - 1
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    periods_with_gaps = _deduplicate_periods(periods).withColumn(
        "free_days", when(gap_days >= 1, gap_days)
    )
    return periods_with_gaps.withColumn(
        "spell_no", (count("free_days").over(running_window) + 1).cast("int")
    ).drop("covered")


def aggregate_spells(numbered_periods: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_spell_numbers`` to one row per continuous arrears spell."""
    return numbered_periods.groupBy("user_id", "spell_no").agg(
        F.min("first_day").alias("spell_start"),
        F.max("last_day").alias("spell_end"),
        F.max("free_days").alias("free_days"),
    )


def compute_arrears_on_days(periods: DataFrame, query_days: DataFrame) -> DataFrame:
    """Return ``late_instalments`` and maximum ``dpd`` per distinct (``user_id``, ``day``) of ``query_days`` in arrears.

    A sweep line over each customer's dates keeps a running count of open periods. A period becomes the oldest open
    one once all earlier periods have closed, provided that it ends after them.
    """
    boundary_events = array(
        struct(col("first_day").alias("day"), lit(1).alias("change")),
        struct(date_add("last_day", 1).alias("day"), lit(-1).alias("change")),
    )
    non_nested_periods = _deduplicate_periods(periods).filter(
        isnull("covered") | (col("last_day") > col("covered"))
    )
    events = union_by_name(
        [
            periods.select("user_id", inline(boundary_events)),
            non_nested_periods.select(
                "user_id",
                greatest("first_day", date_add("covered", 1)).alias("day"),
                "first_day",
            ),
            query_days.select("user_id", "day", lit(True).alias("asked")),
        ]
    )
    daily_events = events.groupBy("user_id", "day").agg(
        F.sum("change").alias("change"),
        F.max("first_day").alias("first_day"),
        F.max("asked").alias("asked"),
    )
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_status = daily_events.withColumns(
        {
            "late_instalments": F.sum("change").over(running_window),
            "dpd": datediff("day", F.max("first_day").over(running_window)) + 1,
        }
    )
    in_arrears = daily_status.filter(col("asked") & (col("late_instalments") > 0))
    return in_arrears.select("user_id", "day", "late_instalments", "dpd")
