"""Application velocity: counts of recent prior applications, the in-house counterpart of the multi-lender count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when, zeroifnull

from duebook.functions.dates import epoch_micros, timedelta_to_micros
from duebook.functions.rules import is_approved
from duebook.operators.running import TIME_BLOCK_MICROS, with_preceding_aggregates
from duebook.sources.warehouse import Source, Warehouse


def application_velocity(
    spark: SparkSession, source: Source, *, horizons: Sequence[int] = (1, 7, 90)
) -> DataFrame:
    """For each application, count the customer's prior applications within each lookback horizon (in days).

    Also return the previous application's timestamp and, for the longest horizon, the unapproved count. Each
    application emits +1 when it is created and -1 when the horizon expires, so the counts are running sums and need
    no self-join.
    """
    max_horizon = max(horizons)
    count_specs = {f"prior_{days}d": (days, lit(1)) for days in horizons}
    count_specs[f"unapproved_{max_horizon}d"] = (max_horizon, when(~is_approved(), 1))

    applications_df = Warehouse(spark, source)["credit_applications"]
    valid_df = applications_df.filter(isnotnull("user_id") & isnotnull("created_at"))
    age_days = col("age_days")
    events_df = valid_df.withColumn("made", epoch_micros("created_at")).withColumn(
        "age_days", explode(lit(sorted({0, *horizons})))
    )
    deltas_df = events_df.select(
        "user_id",
        (col("made") + age_days * timedelta_to_micros(timedelta(days=1))).alias("at"),
        *[
            when(age_days == 0, col(name)).alias(name)
            for name in ("application_id", "created_at")
        ],
        *[
            when(age_days == 0, increment)
            .when(age_days == days, -increment)
            .alias(name)
            for name, (days, increment) in count_specs.items()
        ],
    )
    aggregations = {"created_at": F.max, **dict.fromkeys(count_specs, F.sum)}
    running_totals_df = with_preceding_aggregates(
        deltas_df, ["user_id"], "at", aggregations, TIME_BLOCK_MICROS
    )
    return running_totals_df.filter(isnotnull("created_at")).select(
        "application_id",
        "user_id",
        "created_at",
        *[zeroifnull(f"{name}_before").alias(name) for name in count_specs],
        col("created_at_before").alias("previous_at"),
    )
