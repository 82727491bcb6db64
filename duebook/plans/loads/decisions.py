"""Tables derived from the raw decision log. Loads are idempotent for any range of log dates."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from duebook.functions.dates import truncate_to_day
from duebook.operators.decisions import explode_features
from duebook.operators.joins import count_duplicates, find_hot_keys
from duebook.sources.scratch import materialize
from duebook.sources.tables import DailyTable, resolve_load_folder, output_folder
from duebook.sources.warehouse import Source, Warehouse

ACCEPTED = "accepted"

_ROWS_PER_FILE = 500_000


def decision_log_ingest(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Deduplicate decisions, writing valid ones to ``decision_log`` and invalid ones to ``decision_quarantine``.

    Quarantined rows keep their validation status in ``verdict``. Returns, per log date and verdict, the number of
    decisions written, duplicates dropped and late-arriving decisions (logged on a later day than they were made).
    """
    raw = Warehouse(spark, source).decisions(start, end)
    folder = resolve_load_folder(spark, output, source)
    validated = raw.withColumn("verdict", _validation_status())
    is_accepted = col("verdict") == ACCEPTED
    dedupe_and_partition = make_dedupe_and_partition_step(raw)
    accepted = dedupe_and_partition(validated.filter(is_accepted).drop("verdict"))
    DailyTable(spark, folder, "decision_log", "log_date").replace_days(accepted)
    DailyTable(spark, folder, "decision_quarantine", "log_date").replace_days(
        dedupe_and_partition(validated.filter(~is_accepted))
    )

    is_late = (truncate_to_day("decided_at") < col("log_date")).alias("is_late")
    decisions = count_duplicates(
        validated.select("decision_id", "log_date", "verdict", is_late)
    )
    return decisions.groupBy("log_date", "verdict").agg(
        count("*").alias("decisions"),
        F.sum(col("copies") - 1).alias("copies_dropped"),
        count_if("is_late").alias("late_decisions"),
    )


def decision_features(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write ``decision_features``, one row per decision and feature, so downstream jobs need not parse payloads.

    If a feature appears twice in a payload, its first value is kept. Returns the full saved table.
    """
    raw = Warehouse(spark, source).decisions(start, end).drop("decided_at")
    features = (
        explode_features(make_dedupe_and_partition_step(raw)(raw))
        .select("decision_id", "feature", "user_id", "log_date", "scene", "token")
        .withColumn(
            "int_value",
            when(col("token").rlike("^-?[0-9]{1,9}$"), col("token").cast("int")),
        )
    )
    table = DailyTable(
        spark, output_folder(spark, output), "decision_features", "log_date"
    )
    table.replace_days(features)
    return table.read(features.schema)


def make_dedupe_and_partition_step(
    decision_log: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that deduplicates rows of ``decision_log`` and repartitions them by date in one shuffle.

    Large days are salted by a hash of the decision id, so all duplicates of a decision reach the task that writes it.
    Only hot decision ids, detected from the id column alone, are deduplicated before that shuffle.
    """
    large_days = broadcast(
        materialize(find_hot_keys(decision_log, ["log_date"], _ROWS_PER_FILE))
    )
    hot_ids = broadcast(materialize(find_hot_keys(decision_log, ["decision_id"])))

    def dedupe_and_partition(df: DataFrame) -> DataFrame:
        deduped_hot_rows = df.join(hot_ids, "decision_id", "left_semi").distinct()
        decisions = df.join(hot_ids, "decision_id", "left_anti").unionByName(
            deduped_hot_rows
        )
        salt = pmod(xxhash64("decision_id"), coalesce("_slices", lit(1))).alias(
            "_slice"
        )
        salted = decisions.join(large_days, "log_date", "left").select(
            *df.columns, salt
        )
        return salted.repartition("log_date", "_slice").distinct().drop("_slice")

    return dedupe_and_partition


def _validation_status() -> Column:
    payload = col("payload")
    return (
        when(isnull("user_id"), "no_user")
        .when(isnull("decided_at"), "no_time")
        .when(isnull("scene"), "no_scene")
        .when(payload.isNull() | payload.isin("", "[]"), "empty_payload")
        .when(~(payload.startswith("[{") & payload.endswith("}]")), "broken_payload")
        .otherwise(ACCEPTED)
    )
