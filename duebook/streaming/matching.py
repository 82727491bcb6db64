"""Streaming interval join of applications with the multi-lender checks that followed them.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. Instead, both streams are
written to a narrow history table, and each micro-batch is joined with only the history that is close to it in event
time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull

from duebook.functions.dates import (
    epoch_micros,
    timedelta_to_interval,
    timedelta_to_micros,
)
from duebook.functions.numbers import floor_div
from duebook.operators.decisions import filter_checks
from duebook.operators.joins import join_salted, union_by_name
from duebook.sources.merged import MergedTable
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.history import get_covering_periods
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "application_decisions"


def open_application_decisions_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = """application_id long, decision_id long, user_id long,
        created_at timestamp_ntz, decided_at timestamp_ntz, delay_seconds long"""
    return MergedTable(spark, f"{folder}/{TABLE_NAME}", schema)


def start_application_decisions_stream(
    applications: DataFrame,
    decisions: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    within_minutes: int = 10,
) -> StreamingTable:
    """Start the query that appends each matched pair to ``application_decisions`` once both sides have arrived."""
    spark = applications.sparkSession
    max_delay = timedelta(minutes=within_minutes)
    input_streams = [
        applications.select("user_id", col("created_at").alias("at"), "application_id"),
        filter_checks(decisions).select(
            "user_id", col("decided_at").alias("at"), "decision_id"
        ),
    ]
    events = (
        union_by_name(input_streams)
        .filter(isnotnull("user_id") & isnotnull("at"))
        .withColumn("micros", epoch_micros("at"))
    )
    table = open_application_decisions_table(spark, folder)
    history = MergedTable(
        spark,
        f"{get_state_folder(folder, TABLE_NAME)}/events",
        events.schema.toDDL(),
        time="at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_events = materialize(batch_df)
            prior_events = history.read(
                get_covering_periods(new_events, "at", reach=max_delay)
            )
            all_decisions = _get_distinct_decisions(
                new_events.unionByName(prior_events)
            )
            new_decisions = _get_distinct_decisions(new_events).join(
                _get_distinct_decisions(prior_events), "decision_id", "left_anti"
            )
            table.merge(
                join_within_interval(new_events, all_decisions, max_delay).unionByName(
                    join_within_interval(prior_events, new_decisions, max_delay)
                ),
                batch_id,
            )
            history.merge(new_events, batch_id)

    return StreamingTable(
        start(events, process_batch, folder, TABLE_NAME, trigger_interval), table.read
    )


def stream_application_decisions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    within_minutes: int = 10,
) -> DataFrame:
    """Incrementally join each application to the customer's multi-lender checks in the next ``within_minutes``."""
    folder = output_folder(spark, output)
    applications, decisions = [
        open_source_stream(
            spark, source, table, get_state_folder(folder, TABLE_NAME), batches
        )
        for table in ("credit_applications", "decision_log")
    ]
    return start_application_decisions_stream(
        applications, decisions, folder, within_minutes=within_minutes
    ).caught_up()


def _get_distinct_decisions(events: DataFrame) -> DataFrame:
    return events.filter(isnotnull("decision_id")).distinct()


def join_within_interval(
    applications: DataFrame, decisions: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each application to the same customer's decisions made at most ``max_delay`` later.

    The join key includes a ``max_delay``-sized time bucket, so a row is never compared with all rows of a high-volume
    account. A matching decision falls in the application's bucket or the next. Skewed buckets are salted across tasks.
    """
    time_bucket = floor_div("micros", timedelta_to_micros(max_delay))
    bucketed_applications = applications.filter(isnotnull("application_id")).select(
        "application_id",
        "user_id",
        col("at").alias("created_at"),
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    bucketed_decisions = decisions.select(
        "decision_id",
        "user_id",
        col("at").alias("decided_at"),
        time_bucket.alias("slot"),
    )
    deadline = col("created_at") + timedelta_to_interval(max_delay)
    return (
        join_salted(bucketed_applications, bucketed_decisions, ["user_id", "slot"])
        .filter(col("decided_at").between(col("created_at"), deadline))
        .select("application_id", "decision_id", "user_id", "created_at", "decided_at")
        .withColumn(
            "delay_seconds", (col("decided_at") - col("created_at")).cast("long")
        )
    )
