"""Tables derived from batches of loan snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    struct,
)

from duebook.clock import RUN_DATE
from duebook.operators.balances import get_daily_loan_snapshots
from duebook.sources.merged import MergedTable
from duebook.sources.schemas import SCHEMAS
from duebook.sources.tables import (
    DailyTable,
    resolve_load_folder,
    output_folder,
    replace_table,
)
from duebook.sources.warehouse import Source, Warehouse

# A loan's current state is its highest row when ordered by these columns, with nulls sorting lowest.
_STATE_COLUMNS = ("last_seen_on", "outstanding_cents", "dpd", "user_id")


def load_snapshot_days(
    spark: SparkSession, batches: Sequence[DataFrame], folder: str
) -> DataFrame:
    """Load batches of complete days into the date-partitioned ``loan_snapshots`` table in ``folder`` and return it."""
    table = DailyTable(spark, folder, "loan_snapshots", "snapshot_date")
    for batch in batches:
        table.replace_days(batch.hint("rebalance", "snapshot_date"))
    return table.read(SCHEMAS["loan_snapshots"])


def snapshot_daily_load(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
    with_history: bool = True,
) -> DataFrame:
    """Write the snapshots to a date-partitioned table and return the loaded days' control totals, read back from it.

    The incremental load writes the days from ``run_date`` onwards, then reloads the previous day to pick up
    late-arriving corrections. ``with_history`` first backfills all earlier days, as required for a new table.
    """
    snapshots = Warehouse(spark, source)["loan_snapshots"]
    snapshot_date = col("snapshot_date")
    yesterday = run_date - timedelta(days=1)
    backfill_filters = [snapshot_date < run_date] if with_history else []
    batch_filters = [
        *backfill_filters,
        snapshot_date >= run_date,
        snapshot_date == yesterday,
    ]
    loaded = load_snapshot_days(
        spark,
        [snapshots.filter(condition) for condition in batch_filters],
        resolve_load_folder(spark, output, source),
    )
    if not with_history:
        loaded = loaded.filter(snapshot_date >= yesterday)
    # Compute the two distinct counts separately: a single aggregation would expand every row three times.
    loan_counts = loaded.groupBy(snapshot_date).agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("loans")
    )
    sums = [
        F.sum(name).alias(name) for name in ("principal_cents", "outstanding_cents")
    ]
    return loan_counts.join(
        loaded.groupBy(snapshot_date).agg(
            count_distinct("user_id").alias("users"), *sums
        ),
        "snapshot_date",
    )


def open_loan_state_table(spark: SparkSession, folder: str) -> MergedTable:
    schema = "order_id long, user_id long, first_seen_on date, last_seen_on date, outstanding_cents long, dpd int"
    return MergedTable(spark, f"{folder}/loan_state", schema, _get_latest_states)


def merge_loan_states(batch: DataFrame, folder: str) -> DataFrame:
    """Upsert a batch of snapshot rows into the ``loan_state`` table in ``folder`` and return the table.

    The latest row per loan is kept regardless of its batch, so batches may be late, duplicated or out of order.
    """
    updates = batch.withColumns(
        {"first_seen_on": col("snapshot_date"), "last_seen_on": col("snapshot_date")}
    )
    table = open_loan_state_table(batch.sparkSession, folder)
    table.merge(updates.select("order_id", "first_seen_on", *_STATE_COLUMNS))
    return table.read()


def loan_state_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
    late_days: int = 7,
    with_history: bool = True,
) -> DataFrame:
    """Upsert each loan's latest known state into ``loan_state`` and return the table.

    The incremental load merges everything from yesterday onwards, then late-arriving data from the ``late_days`` before
    the run date. ``with_history`` first backfills all earlier days, as required for a new table.
    """
    snapshots = Warehouse(spark, source)["loan_snapshots"]
    snapshot_date = col("snapshot_date")
    yesterday = run_date - timedelta(days=1)
    lookback_start = run_date - timedelta(days=late_days)
    folder = output_folder(spark, output)
    if with_history:
        merge_loan_states(snapshots.filter(snapshot_date < lookback_start), folder)
    merge_loan_states(snapshots.filter(snapshot_date >= yesterday), folder)
    return merge_loan_states(
        snapshots.filter(
            (snapshot_date >= lookback_start) & (snapshot_date < yesterday)
        ),
        folder,
    )


def loan_status_history(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write ``loan_status_history``, an SCD Type 2 table with one row per loan and period in one delinquency tier.

    ``valid_to`` is exclusive, and null for the current period. The windows hold at most one row per day for a loan.
    """
    snapshot_window = Window.partitionBy("order_id").orderBy("snapshot_date")
    period_window = Window.partitionBy("order_id").orderBy("valid_from")
    periods = (
        get_daily_loan_snapshots(Warehouse(spark, source)["loan_snapshots"])
        .withColumn("changed", lag("tier").over(snapshot_window) != col("tier"))
        .withColumn("period", count_if("changed").over(snapshot_window))
        .groupBy("order_id", "period", "tier")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            count("*").alias("snapshot_days"),
            F.max("dpd").alias("max_dpd"),
        )
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .select(
            "order_id", "valid_from", "valid_to", "tier", "snapshot_days", "max_dpd"
        )
    )
    return replace_table(
        periods, output_folder(spark, output), "loan_status_history", database
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest = states.groupBy("order_id").agg(
        F.min("first_seen_on").alias("first_seen_on"),
        F.max(struct(*_STATE_COLUMNS)).alias("state"),
    )
    return latest.select(
        "order_id",
        "state.user_id",
        "first_seen_on",
        "state.last_seen_on",
        "state.outstanding_cents",
        "state.dpd",
    )
