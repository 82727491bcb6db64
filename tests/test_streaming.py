"""Streaming results match the equivalent batch computation, regardless of arrival order or restarts."""

import os
import random
import time
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, spark_partition_id

from duebook import jobs
from duebook.functions.dates import epoch_micros
from duebook.sources import merged
from duebook.sources.merged import MergedTable
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse
from duebook.streaming.feeds import (
    SourceChangedError,
    open_source_stream,
    read_parquet_stream,
)
from duebook.streaming.funnel import start_application_funnel_stream
from duebook.streaming.history import get_covering_periods
from duebook.streaming.matching import join_within_interval
from duebook.streaming.volume import get_customer_districts
from tests.awkward import generate_edge_case_tables
from tests.rows import application
from tests.support import (
    assert_matches_sql,
    collect_single_row,
    collect_rows,
    count_shuffled_rows,
    write_rows,
    write_source,
)

SOURCE_TABLES_BY_JOB = {
    jobs.stream_application_funnel: ["credit_applications"],
    jobs.stream_application_bursts: ["credit_applications"],
    jobs.stream_application_decisions: ["credit_applications", "decision_log"],
    jobs.stream_multi_lender_alerts: ["decision_log"],
    jobs.stream_customer_exposure: ["loan_snapshots"],
    jobs.stream_order_volume: ["loan_orders"],
}
NOON = datetime(2018, 1, 1, 12)


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between the table write and the batch commit."""
    (commits_dir,) = output.glob("_streams/*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]"))
    for file in commits_dir.glob(f"*{last_batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_JOB)
def test_stream_resumes_without_data_loss_or_duplicates(spark, tmp_path, job):
    """Ingest four files one at a time with the default batching, then a fifth in a single batch."""
    tables = generate_edge_case_tables(seed=2)
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    write_rows(landing / "user_orgs.parquet", "user_orgs", tables["user_orgs"])
    for file_index in range(5):
        for table in SOURCE_TABLES_BY_JOB[job]:
            write_rows(
                landing / f"{table}.parquet" / f"{file_index}.parquet",
                table,
                tables[table][file_index::5],
            )
        result_df = job(
            spark,
            str(landing),
            output=str(output),
            **({"batches": 0} if file_index == 4 else {}),
        )
        if file_index == 1:
            delete_last_commit(output)
    assert_matches_sql(result_df, job, write_source(tmp_path / "whole", tables))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that lands a file of one customer's applications, created the given minutes after noon."""

    def write_applications(*minutes):
        rows = [
            {
                "application_id": m,
                "user_id": 1,
                "credit_type": 10,
                "created_at": minutes_after_noon(m),
            }
            for m in minutes
        ]
        write_rows(
            tmp_path / "credit_applications.parquet" / f"{minutes[0]}.parquet",
            "credit_applications",
            rows,
        )

    return write_applications


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_late_application_merges_two_sessions_into_one_burst(spark, tmp_path, deliver):
    def collect_bursts():
        bursts_df = jobs.stream_application_bursts(
            spark, str(tmp_path), output=f"{tmp_path}/output", batches=0
        )
        return collect_rows(bursts_df, "started_at", "ended_at", "applications")

    deliver(*range(0, 301, 30), 360, 390, 421)
    assert collect_bursts() == [(minutes_after_noon(0), minutes_after_noon(300), 11)]
    deliver(330)
    assert collect_bursts() == [(minutes_after_noon(0), minutes_after_noon(390), 14)]


def test_burst_detection_handles_out_of_order_applications(spark, tmp_path, deliver):
    minutes = [29, 59, 89, 120, 150, 600, 601, 631]
    for minute in random.Random(3).sample(minutes, len(minutes)):
        deliver(minute)
    bursts_df = jobs.stream_application_bursts(
        spark, str(tmp_path), batches=len(minutes)
    )
    assert collect_rows(bursts_df, "started_at", "applications") == [
        (minutes_after_noon(29), 3),
        (minutes_after_noon(600), 3),
    ]


def test_late_application_matches_decision_across_month_boundary(spark, tmp_path):
    def ingest_and_collect_pairs(table, *rows):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{uuid.uuid4()}.parquet", table, rows
        )
        pairs_df = jobs.stream_application_decisions(
            spark, str(tmp_path), output=f"{tmp_path}/output", batches=0
        )
        return collect_rows(pairs_df, "application_id", "decision_id", "delay_seconds")

    (tmp_path / "credit_applications.parquet").mkdir()
    decision_times = {"log_date": "2018-02-01", "decided_at": "2018-02-01 00:05"}
    decision = {"decision_id": 9, "user_id": 1, "scene": 231050, **decision_times}
    within_window = {
        "application_id": 1,
        "user_id": 1,
        "created_at": "2018-01-31 23:55",
    }
    before_window = {
        "application_id": 2,
        "user_id": 1,
        "created_at": "2018-01-31 23:54:59.999999",
    }
    assert ingest_and_collect_pairs("decision_log", decision) == []
    assert ingest_and_collect_pairs(
        "credit_applications", within_window, before_window
    ) == [(1, 9, 600)]
    assert ingest_and_collect_pairs("decision_log", decision) == [(1, 9, 600)]


def test_history_read_prunes_month_partitions_despite_outlier_timestamp(
    spark, tmp_path
):
    history = MergedTable(spark, str(tmp_path), "at timestamp_ntz", time="at")
    history.merge(
        spark.createDataFrame(
            [(datetime(2018, month, 1),) for month in range(1, 13)], "at timestamp_ntz"
        )
    )
    timestamps = [datetime(2018, 2, 28, 23), datetime(9999, 12, 31, 23, 59, 59)]
    batch_df = spark.createDataFrame(zip(timestamps), "at timestamp_ntz")
    history_df = history.read(
        get_covering_periods(batch_df, "at", reach=timedelta(hours=1))
    )
    assert collect_rows(history_df) == [(datetime(2018, 3, 1),)]
    assert {file.split("month=")[1][:7] for file in history_df.inputFiles()} == {
        "2018-02",
        "2018-03",
    }


def test_compaction_limits_folder_count_over_many_batches(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(merged, "FAN_IN", 2)
    for minute in random.Random(1).sample(range(0, 360, 30), 12):
        deliver(minute)
    bursts_df = jobs.stream_application_bursts(
        spark, str(tmp_path), output=f"{tmp_path}/output", batches=12
    )
    assert collect_rows(bursts_df, "started_at", "ended_at", "applications") == [
        (minutes_after_noon(0), minutes_after_noon(330), 12)
    ]
    assert len(list(tmp_path.glob("output/_streams/*/pieces/*/month=*"))) == 4


def test_interval_join_spreads_skewed_key_across_partitions(spark, large_scale):
    event_time = lit(NOON.isoformat()).cast("timestamp_ntz") + make_dt_interval(
        secs=col("id")
    )
    events_df = spark.range(60).select(
        (col("id") * 0).alias("user_id"),
        event_time.alias("at"),
        col("id").alias("application_id"),
        col("id").alias("decision_id"),
    )
    events_df = events_df.withColumn("micros", epoch_micros("at"))
    partition_sizes = Counter(
        collect_rows(
            join_within_interval(events_df, events_df, timedelta(minutes=10)).select(
                spark_partition_id()
            )
        )
    )
    assert partition_sizes.total() == 60 * 61 // 2
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_district_lookup_shuffles_only_organizations_in_batch(spark, sample_source):
    user_orgs_df = Warehouse(spark, sample_source)["user_orgs"]
    customers_df = materialize(
        user_orgs_df.limit(3).select(col("org_user_id").alias("user_id"))
    )
    assert (
        0
        < count_shuffled_rows(
            get_customer_districts(customers_df, user_orgs_df), "district"
        )
        < 10
    )


def test_catalog_table_appends_are_streamed_in_place(spark, awkward_source, tmp_path):
    applications_df = Warehouse(spark, awkward_source)["credit_applications"]
    for part, batches in enumerate([3, 0]):
        applications_df.filter(col("application_id") % 2 == part).write.saveAsTable(
            "arriving", mode="append"
        )
        source = {"credit_applications": "arriving"}
        funnel_df = jobs.stream_application_funnel(
            spark, source, output=str(tmp_path), batches=batches
        )
    assert_matches_sql(funnel_df, jobs.stream_application_funnel, awkward_source)
    assert not list(tmp_path.rglob("replay"))


def test_stream_rejects_changed_source_on_resume(spark, tmp_path, source_of, deliver):
    source = source_of(credit_applications=[application(1)])
    output = f"{tmp_path}/output"
    for batches in (3, 0):
        assert (
            jobs.stream_application_funnel(
                spark, source, output=output, batches=batches
            )
            .first()
            .applications
            == 1
        )
    write_rows(
        Path(source, "credit_applications.parquet"),
        "credit_applications",
        [application(2)],
    )
    deliver(1)
    for changed_source in (source, str(tmp_path)):
        with pytest.raises(SourceChangedError, match="would lose or repeat rows"):
            jobs.stream_application_funnel(spark, changed_source, output=output)


def test_stream_reads_late_file_with_old_modification_time(spark, tmp_path, deliver):
    def count_applications():
        funnel_df = jobs.stream_application_funnel(
            spark, str(tmp_path), output=f"{tmp_path}/output", batches=0
        )
        return collect_single_row(funnel_df)["applications"]

    deliver(1)
    assert count_applications() == 1
    deliver(2)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        tmp_path / "credit_applications.parquet" / "2.parquet",
        (one_year_ago, one_year_ago),
    )
    assert count_applications() == 2


def test_date_partitioned_table_is_replayed_in_place(spark, awkward_source, tmp_path):
    jobs.snapshot_daily_load(spark, awkward_source, output=str(tmp_path))
    exposure_df = jobs.stream_customer_exposure(
        spark, str(tmp_path), output=str(tmp_path)
    )
    assert_matches_sql(exposure_df, jobs.stream_customer_exposure, awkward_source)
    assert not list(tmp_path.rglob("replay"))


def test_order_volume_excludes_customers_without_organization(spark, source_of):
    assert jobs.stream_order_volume(
        spark, source_of(loan_orders=generate_edge_case_tables(seed=2)["loan_orders"])
    ).isEmpty()


def test_history_is_replayed_exactly_once_in_multiple_batches(
    spark, awkward_source, tmp_path
):
    def replay_and_count_batches():
        applications = open_source_stream(
            spark, awkward_source, "credit_applications", str(tmp_path), batches=4
        )
        stream = start_application_funnel_stream(applications, str(tmp_path))
        assert_matches_sql(
            stream.caught_up(), jobs.stream_application_funnel, awkward_source
        )
        return sum(
            progress.numInputRows > 0 for progress in stream.query.recentProgress
        )

    assert [replay_and_count_batches(), replay_and_count_batches()] == [4, 0]


def test_running_query_reads_new_files_and_preserves_session_config(
    spark, tmp_path, deliver
):
    original_conf = spark.conf.getAll
    deliver(1)
    applications = read_parquet_stream(
        spark, "credit_applications", f"{tmp_path}/credit_applications.parquet"
    )
    stream = start_application_funnel_stream(
        applications, f"{tmp_path}/output", every="1 second"
    )
    try:
        stream.query.processAllAvailable()
        deliver(2, 3)
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert collect_rows(
        stream.read().agg(F.sum("applications"), F.sum("applicants"))
    ) == [(3, 1)]
    assert spark.conf.getAll == original_conf
