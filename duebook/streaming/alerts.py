"""Streaming watch list of customers who apply at many other lenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from duebook import codes
from duebook.operators.decisions import extract_multi_lender_signals
from duebook.sources.merged import MergedTable
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source
from duebook.streaming.dedupe import deduplicate_stream
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "multi_lender_watch_list"
TOP_BAND = codes.HIT_BANDS[-1]


def open_watch_list_table(spark: SparkSession, folder: str) -> MergedTable:
    schema_ddl = """user_id long, alerts long, first_alert_at timestamp_ntz, last_alert_at timestamp_ntz, peak_hits int,
        latest_hits int, latest_decision_id long"""
    return MergedTable(
        spark, f"{folder}/{TABLE_NAME}", schema_ddl, _merge_customer_entries
    )


def start_multi_lender_alerts_stream(
    decisions_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    min_hits: int = TOP_BAND,
) -> StreamingTable:
    """Start the query that updates ``multi_lender_watch_list`` from a decision stream. Only alerts are kept in state."""
    alerts_df = deduplicate_stream(
        extract_multi_lender_signals(decisions_df).filter(col("hits_12m") >= min_hits)
    )
    entries_df = alerts_df.select(
        "user_id",
        lit(1).cast("long").alias("alerts"),
        col("decided_at").alias("first_alert_at"),
        col("decided_at").alias("last_alert_at"),
        col("hits_12m").alias("peak_hits"),
        col("hits_12m").alias("latest_hits"),
        col("decision_id").alias("latest_decision_id"),
    )
    table = open_watch_list_table(decisions_df.sparkSession, folder)
    query = start(entries_df, table.merge, folder, TABLE_NAME, trigger_interval)
    return StreamingTable(query, lambda: table.read().drop("latest_decision_id"))


def stream_multi_lender_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    min_hits: int = TOP_BAND,
) -> DataFrame:
    """Update and return the watch list of customers whose twelve-month multi-lender count has reached ``min_hits``."""
    folder = output_folder(spark, output)
    decisions_df = open_source_stream(
        spark, source, "decision_log", get_state_folder(folder, TABLE_NAME), batches
    )
    return start_multi_lender_alerts_stream(
        decisions_df, folder, min_hits=min_hits
    ).caught_up()


def _merge_customer_entries(entries: DataFrame) -> DataFrame:
    latest_alert = F.max(struct("last_alert_at", "latest_decision_id", "latest_hits"))
    customer_alerts_df = entries.groupBy("user_id").agg(
        F.sum("alerts").alias("alerts"),
        F.min("first_alert_at").alias("first_alert_at"),
        F.max("peak_hits").alias("peak_hits"),
        latest_alert.alias("latest"),
    )
    return customer_alerts_df.select("*", "latest.*").select(*entries.columns)
