"""Recovery metrics for late instalments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, percentile, when, zeroifnull

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import truncate_to_month
from duebook.functions.delinquency import has_reached_tier
from duebook.functions.numbers import safe_divide, sum_where
from duebook.operators.joins import count_duplicates
from duebook.sources.warehouse import Source, Warehouse


def instalment_recovery(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report late instalments, recoveries and days to recovery by due month.

    The median is exact, but is computed from a histogram of days to recovery rather than from individual instalments.
    """
    due_instalments_df = (
        Warehouse(spark, source)["repayments"]
        .filter(col("due_on") < run_date)
        .distinct()
    )
    histogram_df = count_duplicates(
        due_instalments_df.select(
            truncate_to_month("due_on").alias("due_month"),
            when(col("settled_dpd") >= 1, col("settled_dpd")).alias("days"),
            (isnull("settled_dpd") & has_reached_tier(1)).alias("is_open"),
        )
    )

    def count_instalments(condition: Column) -> Column:
        return zeroifnull(sum_where(condition, "copies"))

    recovered_count = count_instalments(isnotnull("days"))
    open_count = count_instalments(col("is_open"))
    return histogram_df.groupBy("due_month").agg(
        F.sum("copies").alias("instalments"),
        (recovered_count + open_count).alias("late_instalments"),
        open_count.alias("open_instalments"),
        *[
            count_instalments(col("days") <= days).alias(f"recovered_{days}d")
            for days in codes.OVERDUE_TIERS
        ],
        safe_divide(recovered_count, recovered_count + open_count).alias(
            "recovery_rate"
        ),
        percentile("days", 0.5, col("copies")).alias("median_days"),
    )
