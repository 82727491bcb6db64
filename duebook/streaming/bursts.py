"""Application bursts: sessions in which one customer applies repeatedly.

Spark's session windows need a watermark to emit results, and would drop late rows. Instead, each micro-batch is
pre-aggregated into partial sessions: a customer's applications within one gap-sized time bucket, which always belong
to the same session. These are then merged with the stored bursts and the few earlier partial sessions within range.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, lit, when

from duebook.functions.dates import epoch_micros, timedelta_to_micros
from duebook.functions.numbers import floor_div
from duebook.functions.rules import is_approved
from duebook.operators.joins import union_by_name
from duebook.sources.merged import MergedTable
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.history import get_covering_periods
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "application_bursts"

_BURST_SCHEMA = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, applications long, approvals long"
_BURST, _EARLIER_PIECE, _NEW_PIECE = range(3)


def open_application_bursts_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{folder}/{TABLE_NAME}",
        _BURST_SCHEMA,
        _get_latest_bursts,
        time="ended_at",
    )


def start_application_bursts_stream(
    applications: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    gap_minutes: int = 30,
    min_applications: int = 3,
) -> StreamingTable:
    """Start the query that incrementally updates ``application_bursts`` from a stream of applications."""
    spark = applications.sparkSession
    gap = timedelta(minutes=gap_minutes)
    valid_applications = applications.filter(
        isnotnull("user_id") & isnotnull("created_at")
    )
    valid_applications = valid_applications.select("user_id", "created_at", "state")
    table = open_application_bursts_table(spark, folder)
    history = MergedTable(
        spark,
        f"{get_state_folder(folder, TABLE_NAME)}/pieces",
        _BURST_SCHEMA,
        time="started_at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_partials = materialize(_build_partial_sessions(batch_df, gap))
            # A session below the burst threshold is short, so a bounded range around the new rows covers all of it.
            periods = get_covering_periods(
                new_partials, "started_at", reach=max(min_applications, 2) * gap
            )
            stored_dfs = table.read(
                [(period_start, datetime.max) for period_start, _ in periods[:1]]
            ), history.read(periods)
            bursts, prior_partials = [
                df.join(new_partials, "user_id", "left_semi") for df in stored_dfs
            ]
            table.merge(
                _merge_sessions(bursts, prior_partials, new_partials, gap).filter(
                    col("applications") >= min_applications
                ),
                batch_id,
            )
            history.merge(new_partials, batch_id)

    return StreamingTable(
        start(valid_applications, process_batch, folder, TABLE_NAME, trigger_interval),
        table.read,
    )


def stream_application_bursts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    gap_minutes: int = 30,
    min_applications: int = 3,
) -> DataFrame:
    """Incrementally sessionize each customer's applications and return sessions with at least ``min_applications``."""
    folder = output_folder(spark, output)
    applications = open_source_stream(
        spark,
        source,
        "credit_applications",
        get_state_folder(folder, TABLE_NAME),
        batches,
    )
    return start_application_bursts_stream(
        applications, folder, None, gap_minutes, min_applications
    ).caught_up()


def _build_partial_sessions(applications: DataFrame, gap: timedelta) -> DataFrame:
    time_bucket = floor_div(epoch_micros("created_at"), timedelta_to_micros(gap)).alias(
        "slot"
    )
    partial_sessions = applications.groupBy("user_id", time_bucket).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("applications"),
        count_if(is_approved()).alias("approvals"),
    )
    return partial_sessions.drop("slot")


def _merge_sessions(
    bursts: DataFrame,
    prior_partials: DataFrame,
    new_partials: DataFrame,
    gap: timedelta,
) -> DataFrame:
    """Merge intervals within ``gap`` of each other and return the sessions that contain a new partial session.

    Prior partial sessions inside a stored burst are skipped, because the burst's totals already include them.
    """
    dfs_by_kind = {
        _BURST: bursts,
        _EARLIER_PIECE: prior_partials,
        _NEW_PIECE: new_partials,
    }
    intervals = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "kind")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    burst_end = F.max(when(col("kind") == _BURST, col("ended_at"))).over(
        preceding_window
    )
    flagged_intervals = intervals.withColumns(
        {
            "is_counted": (col("kind") == _EARLIER_PIECE)
            & (col("started_at") <= burst_end),
            "opens": epoch_micros("started_at")
            > F.max(epoch_micros("ended_at")).over(preceding_window)
            + timedelta_to_micros(gap),
        }
    )
    sessions = (
        flagged_intervals.withColumn("session", count_if("opens").over(user_window))
        .filter(~col("is_counted").eqNullSafe(True))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("applications").alias("applications"),
            F.sum("approvals").alias("approvals"),
            F.max("kind").alias("newest"),
        )
    )
    return sessions.filter(col("newest") == _NEW_PIECE).drop("session", "newest")


def _get_latest_bursts(bursts: DataFrame) -> DataFrame:
    """Return the latest version of each burst. Bursts only grow, so the latest interval contains all earlier ones."""
    widest_first_window = Window.partitionBy("user_id").orderBy(
        "started_at", desc("ended_at"), desc("applications")
    )
    max_preceding_end = F.max("ended_at").over(
        widest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outdated = (col("ended_at") <= max_preceding_end).eqNullSafe(True)
    return (
        bursts.withColumn("outdated", is_outdated)
        .filter(~col("outdated"))
        .drop("outdated")
    )
