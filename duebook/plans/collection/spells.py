"""Customer delinquency history, including days that have no snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
)

from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_day
from duebook.functions.rules import is_loan
from duebook.operators.arrears import (
    compute_arrears_on_days,
    get_overdue_periods,
    assign_spell_numbers,
    aggregate_spells,
)
from duebook.operators.joins import join_skewed, union_by_name
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse


def customer_overdue_spells(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's spells (contiguous periods overdue on any loan), with order counts and gaps in days."""
    periods_df = materialize(
        get_overdue_periods(Warehouse(spark, source)["repayments"], run_date).distinct()
    )
    period_starts_df = assign_spell_numbers(periods_df)
    start_keys = ["user_id", "first_day"]
    spell_keys = ["user_id", "spell_no"]
    order_counts_df = (
        join_skewed(
            periods_df.select(*start_keys, "order_id"),
            period_starts_df.select(*start_keys, "spell_no"),
            start_keys,
        )
        .groupBy(*spell_keys)
        .agg(count_distinct("order_id").alias("orders"))
    )
    spell_days = (datediff("spell_end", "spell_start") + 1).alias("spell_days")
    spells_df = aggregate_spells(period_starts_df).join(order_counts_df, spell_keys)
    return spells_df.select(
        *spell_keys, "spell_start", "spell_end", spell_days, "orders", "free_days"
    )


def daily_overdue_history(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2017, 6, 1),
    run_date: date = RUN_DATE
) -> DataFrame:
    """Count the customers who were overdue, entered delinquency or exited it on each calendar day."""
    periods_df = get_overdue_periods(Warehouse(spark, source)["repayments"], run_date)
    boundary_events = array(
        struct(col("spell_start").alias("calendar_date"), lit(True).alias("enters")),
        struct(
            date_add("spell_end", 1).alias("calendar_date"), lit(False).alias("enters")
        ),
    )
    calendar_df = spark.range((run_date - start).days + 1, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("calendar_date")
    )
    daily_counts_df = (
        union_by_name(
            [
                aggregate_spells(assign_spell_numbers(periods_df)).select(
                    inline(boundary_events)
                ),
                calendar_df,
            ]
        )
        .groupBy("calendar_date")
        .agg(
            count_if("enters").alias("entered_users"),
            count_if(~col("enters")).alias("left_users"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    overdue_count = F.sum(col("entered_users") - col("left_users")).over(
        Window.orderBy("calendar_date")
    )
    history_df = daily_counts_df.select(
        "calendar_date",
        overdue_count.alias("overdue_users"),
        "entered_users",
        "left_users",
    )
    return history_df.filter(col("calendar_date").between(start, run_date))


def orders_while_overdue(spark: SparkSession, source: Source) -> DataFrame:
    """Return loans approved on a day when the customer already had overdue instalments."""
    tables = Warehouse(spark, source)
    loans_df = (
        tables["loan_orders"]
        .filter(is_loan() & isnotnull("user_id") & isnotnull("created_at"))
        .select("order_id", "user_id", truncate_to_day("created_at").alias("day"))
    )
    arrears_df = compute_arrears_on_days(
        materialize(get_overdue_periods(tables["repayments"].distinct())), loans_df
    )
    return (
        join_skewed(loans_df, arrears_df, ["user_id", "day"])
        .withColumnsRenamed({"day": "order_date", "dpd": "dpd_at_order"})
        .select("order_id", "user_id", "order_date", "late_instalments", "dpd_at_order")
        .distinct()
    )
