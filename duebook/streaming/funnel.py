"""Streaming aggregation of the application funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from duebook.functions.dates import truncate_to_day
from duebook.functions.rules import is_credit_request, is_approved, is_newly_approved
from duebook.operators.joins import union_by_name
from duebook.sources.merged import MergedTable, make_sum_merger
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source
from duebook.streaming.dedupe import deduplicate_stream
from duebook.streaming.feeds import DEFAULT_BATCHES, open_source_stream
from duebook.streaming.runner import StreamingTable, start, get_state_folder

TABLE_NAME = "application_funnel"

_KEY_COLUMNS = ("apply_date", "product_code", "channel")


def open_application_funnel_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = """apply_date date, product_code int, channel int,
        applications long, approvals long, credited long, applicants long"""
    return MergedTable(
        spark, f"{folder}/{TABLE_NAME}", schema, make_sum_merger(*_KEY_COLUMNS)
    )


def start_application_funnel_stream(
    applications: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Start the query that incrementally updates ``application_funnel`` from a stream of applications.

    ``every`` is the trigger interval. Streaming queries do not support distinct counts, so each customer is counted
    on their first occurrence for a day, product and channel.
    """
    requests = applications.filter(is_credit_request() & isnotnull("created_at"))
    requests = requests.withColumn("apply_date", truncate_to_day("created_at"))
    distinct_applicants = deduplicate_stream(
        requests.select(*_KEY_COLUMNS, "user_id").filter(isnotnull("user_id"))
    )
    events = union_by_name(
        [requests.select(*_KEY_COLUMNS, "application_id", "state"), distinct_applicants]
    )
    metric_conditions = {
        "applications": isnotnull("application_id"),
        "approvals": is_newly_approved(),
        "credited": is_approved(),
        "applicants": isnotnull("user_id"),
    }
    partial_counts = events.select(
        *_KEY_COLUMNS,
        *[
            condition.eqNullSafe(True).cast("long").alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    table = open_application_funnel_table(applications.sparkSession, folder)
    return StreamingTable(
        start(partial_counts, table.merge, folder, TABLE_NAME, every), table.read
    )


def stream_application_funnel(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally count applications, approvals and distinct applicants per day, product and channel."""
    folder = output_folder(spark, output)
    applications = open_source_stream(
        spark,
        source,
        "credit_applications",
        get_state_folder(folder, TABLE_NAME),
        batches,
    )
    return start_application_funnel_stream(applications, folder).caught_up()
