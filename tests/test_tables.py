"""Sources are checked, and saved tables survive reruns and stops."""

import itertools
import shutil
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path
from textwrap import dedent
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from duebook import jobs
from duebook.plans.loads.snapshots import load_snapshot_days, merge_loan_states
from duebook.plans.managers import weekly
from duebook.sources import merged, tables
from duebook.sources.files import Location
from duebook.sources.footers import find_missing_columns
from duebook.sources.merged import FAN_IN, MergedTable, make_sum_merger
from duebook.sources.schemas import SCHEMAS, SchemaError
from duebook.sources.scratch import materialize, scratch_scope, get_shared_folder
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_matches_sql,
    collect_rows,
    count_scanned_rows,
    count_rows_per_file,
    write_rows,
)


def load_source_dfs(spark, source):
    warehouse = Warehouse(spark, source)
    return {name: warehouse[name] for name in SCHEMAS}


def test_missing_and_mistyped_columns_are_refused(spark, sample_source, tmp_path):
    snapshots = Warehouse(spark, sample_source)["loan_snapshots"].limit(5)
    broken = snapshots.drop("booked_on").withColumn("dpd", col("dpd").cast("string"))
    broken.write.parquet(f"{tmp_path}/loan_snapshots.parquet")
    with pytest.raises(
        SchemaError,
        match="loan_snapshots: booked_on is missing; dpd is string, not int",
    ):
        jobs.snapshot_daily_load(spark, str(tmp_path), output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_catalog_tables_may_have_extra_columns_other_case_and_zoned_times(
    spark, sample_source
):
    grants = Warehouse(spark, sample_source)["credit_grants"]
    stored = grants.select(
        col("auth_at").cast("timestamp"), col("user_id").alias("User_ID")
    )
    stored.withColumn("extra", lit(1)).write.saveAsTable("stored_grants")
    assert_matches_sql(
        jobs.recent_grants(spark, {"credit_grants": "stored_grants"}),
        jobs.recent_grants,
        sample_source,
    )


def test_intermediate_tables_go_to_the_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_a_scope_removes_its_own_intermediate_tables_and_no_others(spark):
    kept = materialize(spark.range(3))
    with scratch_scope():
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()
    assert kept.count() == 3


def test_intermediate_tables_are_removed_when_the_application_ends_and_saved_ones_stay(
    tmp_path,
):
    script = f"""
        from duebook.session import build_session
        from duebook.sources import scratch, tables
        spark = build_session("local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}})
        tables.replace_table(scratch.materialize(spark.range(3)), tables.output_folder(spark, None), "numbers")
    """
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], check=True, capture_output=True
    )
    assert [file.parent.name for file in count_rows_per_file(tmp_path)] == [
        "numbers.parquet"
    ]


def test_a_table_is_checked_again_after_it_changes(spark, source_of):
    source = source_of()
    assert jobs.recent_grants(spark, source).isEmpty()
    write_rows(Path(source, "credit_grants.parquet"), "user_managers", [])
    with pytest.raises(SchemaError, match="auth_at is missing"):
        jobs.recent_grants(spark, source)


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_weekly_refresh_finishes_after_a_stop_and_can_be_repeated(
    spark, awkward_source, tmp_path, monkeypatch
):
    def stop_in_second_table(rows, folder, name, database):
        if name == "overdue_accounts":
            Path(folder, f"{name}.parquet", "_temporary").mkdir(parents=True)
            raise Stop
        return tables.replace_table(rows, folder, name, database)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(weekly, "replace_table", stop_in_second_table)
        jobs.weekly_risk_refresh(spark, awkward_source, output=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_table(spark, str(tmp_path), "overdue_accounts")

    for _ in range(2):
        totals = jobs.weekly_risk_refresh(
            spark, awkward_source, output=str(tmp_path), database="default"
        )
        assert_matches_sql(totals, jobs.weekly_risk_refresh, awkward_source)
        assert_matches_sql(
            spark.table("manager_risk"), jobs.manager_scorecard, awkward_source
        )
        assert_matches_sql(
            spark.table("overdue_accounts"), jobs.overdue_accounts, awkward_source
        )


def test_weekly_refresh_replaces_nothing_if_a_source_is_broken(
    spark, awkward_source, tmp_path
):
    before = collect_rows(
        jobs.manager_scorecard(spark, awkward_source, output=str(tmp_path))
    )
    source = load_source_dfs(spark, awkward_source)
    source["managers"] = source["managers"].drop("hired_on")
    with pytest.raises(SchemaError):
        jobs.weekly_risk_refresh(spark, source, output=str(tmp_path))
    assert collect_rows(read_table(spark, str(tmp_path), "manager_risk")) == before


def test_a_table_is_left_alone_if_its_database_does_not_exist(spark, tmp_path):
    tables.replace_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(ValueError, match="no database nowhere"):
        tables.replace_table(spark.range(5), str(tmp_path), "numbers", "nowhere")
    assert read_table(spark, str(tmp_path), "numbers").count() == 3


def test_the_scorecard_export_needs_only_the_saved_table(
    spark, awkward_source, tmp_path
):
    saved = jobs.manager_scorecard(spark, awkward_source, output=str(tmp_path))
    noon = datetime(2019, 1, 1, 12)
    export = jobs.manager_scorecard_export(
        spark, {}, output=str(tmp_path), run_time=noon, refresh=False
    )
    assert collect_rows(export, "modified_at") == [(noon,)] * saved.count()


def test_a_snapshot_load_replaces_only_its_own_days(spark, source_of, tmp_path):
    def delivery(*loans):
        rows = [
            {"order_id": order_id, "snapshot_date": date(2018, 1, day)}
            for order_id, day in loans
        ]
        return Warehouse(spark, source_of(loan_snapshots=rows))["loan_snapshots"]

    corrected = delivery((3, 2), (3, 2))
    saved = load_snapshot_days(
        spark, [delivery((1, 1), (2, 2)), corrected, corrected], str(tmp_path)
    )
    assert collect_rows(saved.select("order_id", F.day("snapshot_date"))) == [
        (1, 1),
        (3, 2),
        (3, 2),
    ]


@pytest.mark.parametrize("job", [jobs.snapshot_daily_load, jobs.decision_log_ingest])
def test_a_load_refuses_to_overwrite_its_own_source(spark, source_of, job):
    source = source_of()
    with pytest.raises(ValueError, match="overwrite the source"):
        job(spark, source, output=f"file:{source}/")


def test_a_backfill_replaces_its_cutoffs_even_with_nothing(
    spark, awkward_source, tmp_path
):
    history = collect_rows(
        jobs.portfolio_summary_backfill(spark, awkward_source, output=str(tmp_path))
    )
    june = date(2018, 6, 30)
    again = jobs.portfolio_summary_backfill(
        spark, awkward_source, output=str(tmp_path), cutoffs=[june]
    )
    assert collect_rows(again) == history

    source = load_source_dfs(spark, awkward_source)
    source["credit_limits"] = source["credit_limits"].limit(0)
    rest = collect_rows(
        jobs.portfolio_summary_backfill(
            spark, source, output=str(tmp_path), cutoffs=[june]
        )
    )
    assert rest == [row for row in history if row[0] != june] != history


def test_ingest_stores_every_decision_once_however_often_it_runs(
    spark, awkward_source, tmp_path
):
    jobs.decision_log_ingest(
        spark, awkward_source, output=str(tmp_path), end=date(2018, 7, 10)
    )
    jobs.decision_log_ingest(
        spark, awkward_source, output=str(tmp_path), start=date(2018, 3, 1)
    )
    accepted = Warehouse(spark, str(tmp_path))["decision_log"]
    quarantine = spark.read.parquet(f"{tmp_path}/decision_quarantine.parquet")
    raw = Warehouse(spark, awkward_source)["decision_log"]
    assert collect_rows(accepted.union(quarantine.select(raw.columns))) == collect_rows(
        raw.distinct()
    )
    verdicts = {verdict for (verdict,) in collect_rows(quarantine, "verdict")}
    assert verdicts == {
        "no_user",
        "no_time",
        "no_scene",
        "empty_payload",
        "broken_payload",
    }
    assert (tmp_path / "decision_log.parquet" / "log_date=2018-07-25").is_dir()


def test_loan_states_do_not_depend_on_the_order_or_repetition_of_deliveries(
    spark, awkward_source, tmp_path
):
    snapshots = Warehouse(spark, awkward_source)["loan_snapshots"]
    for part in (2, 0, 2, 1):
        delivery = snapshots.filter(pmod(xxhash64(*snapshots.columns), lit(3)) == part)
        states = merge_loan_states(delivery, str(tmp_path))
    assert_matches_sql(states, jobs.loan_state_upsert, awkward_source)


@pytest.fixture
def counts(spark, tmp_path):
    return MergedTable(spark, str(tmp_path), "id long, n long", make_sum_merger("id"))


def make_ones_df(spark, count):
    return spark.range(count).withColumn("n", lit(1))


@pytest.mark.parametrize(
    "stopped", [1, FAN_IN - 1], ids=["adding a segment", "folding a level"]
)
def test_a_merge_that_stops_before_it_is_published_loses_and_doubles_nothing(
    spark, counts, monkeypatch, stopped
):
    def stop(location):
        raise Stop

    for batch in range(stopped):
        counts.merge(make_ones_df(spark, 40), batch)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "touch", stop)
        counts.merge(make_ones_df(spark, 40), stopped)
    assert collect_rows(counts.read()) == list(
        zip(range(40), itertools.repeat(stopped))
    )
    for batch in (stopped, stopped + 1, stopped + 1, stopped, 0):
        counts.merge(make_ones_df(spark, 40), batch)
    assert collect_rows(counts.read()) == list(
        zip(range(40), itertools.repeat(stopped + 2))
    )


def test_a_small_merge_writes_only_its_own_rows(spark, counts, tmp_path):
    counts.merge(make_ones_df(spark, 10_000))
    before = count_rows_per_file(tmp_path)
    counts.merge(make_ones_df(spark, 20))
    after = count_rows_per_file(tmp_path)
    assert before.items() <= after.items()
    assert sum(after.values()) == 10_020
    assert collect_rows(counts.read().groupBy("n").count()) == [(1, 9_980), (2, 20)]


def test_many_merges_leave_few_segments(spark, counts, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "FAN_IN", 3)
    for batch in range(20):
        counts.merge(make_ones_df(spark, batch), batch)
    assert collect_rows(counts.read()) == [(key, 19 - key) for key in range(19)]
    assert len(list(tmp_path.iterdir())) == 6


def without_dpd(rows):
    return rows.drop("dpd")


def with_dpd_as_text(rows):
    return rows.withColumn("dpd", col("dpd").cast("string"))


@pytest.mark.parametrize("damage", [without_dpd, with_dpd_as_text])
@pytest.mark.parametrize(
    ("job", "table", "partition"),
    [
        (jobs.snapshot_daily_load, "loan_snapshots", "snapshot_date"),
        (jobs.weekly_risk_refresh, "repayments", "instalment_no"),
        (jobs.source_key_audit, "repayments", "instalment_no"),
        (jobs.source_table, "loan_snapshots", "snapshot_date"),
    ],
)
def test_a_later_broken_file_in_a_partition_is_refused(
    spark, awkward_source, tmp_path, job, table, partition, damage
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    shutil.copytree(
        awkward_source, source, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = Warehouse(spark, awkward_source)[table]
    rows.write.partitionBy(partition).parquet(f"{source}/{table}.parquet")
    options = {jobs.source_key_audit: {}, jobs.source_table: {"table": table}}.get(
        job, {"output": str(output)}
    )
    job(spark, str(source), **options)
    saved = count_rows_per_file(output)

    last_partition = max((source / f"{table}.parquet").glob("*=*"))
    pq.write_table(
        damage(rows.drop(partition).limit(3)).toArrow(), last_partition / "zz.parquet"
    )
    with pytest.raises(
        SchemaError,
        match=f"{table}: (dpd is missing in .*zz.parquet|.*different types)",
    ):
        job(spark, str(source), **options)
    assert count_rows_per_file(output) == saved


@pytest.mark.parametrize("column", SCHEMAS["decision_log"].names)
def test_a_missing_column_of_any_type_is_told_from_one_that_is_all_null(
    spark, tmp_path, column
):
    folder = tmp_path / "decision_log.parquet"
    write_rows(folder / "a.parquet", "decision_log", [{}])
    assert Warehouse(spark, str(tmp_path))["decision_log"].count() == 1
    pq.write_table(
        pq.read_table(folder / "a.parquet").drop_columns(column), folder / "b.parquet"
    )
    with pytest.raises(SchemaError, match=f"{column} is missing in .*b.parquet"):
        Warehouse(spark, str(tmp_path))["decision_log"]


def test_the_column_check_reads_only_footers_and_the_times_of_wanted_days(
    spark, awkward_source, tmp_path
):
    log = Warehouse(spark, awkward_source)["decision_log"]
    log.write.partitionBy("log_date").parquet(f"{tmp_path}/log")
    wanted = {"log_date": col("log_date") == date(2018, 7, 25)}
    scanned = {
        column: count_scanned_rows(
            find_missing_columns(spark, "decision_log", f"{tmp_path}/log", wanted),
            column,
        )
        for column in ("payload", "decided_at")
    }
    assert scanned == {
        "payload": 0,
        "decided_at": log.filter(wanted["log_date"]).count(),
    }


@pytest.mark.parametrize("table", SCHEMAS)
def test_the_footers_of_usual_files_rule_out_all_stand_ins(spark, sample_source, table):
    search = find_missing_columns(spark, table, f"{sample_source}/{table}.parquet", {})
    assert count_scanned_rows(search, SCHEMAS[table].names[0]) == 0


def test_the_scorecard_export_reads_the_catalog_table_by_name(spark, awkward_source):
    spark.sql("CREATE DATABASE weekly")
    saved = jobs.manager_scorecard(spark, awkward_source, database="weekly")
    assert (
        jobs.manager_scorecard_export(
            spark, {}, database="weekly", refresh=False
        ).count()
        == saved.count()
        > 0
    )


@pytest.mark.parametrize("job", [jobs.collection_worklists, jobs.loan_status_history])
def test_a_second_run_replaces_the_saved_table(
    spark, sample_source, awkward_source, tmp_path, job
):
    for source in (sample_source, awkward_source):
        job(spark, source, output=str(tmp_path))
    assert_matches_sql(
        read_table(spark, str(tmp_path), job.__name__), job, awkward_source
    )


def test_features_are_saved_by_day_and_once_however_often_the_job_runs(
    spark, awkward_source, tmp_path
):
    columns = [
        jobs.decision_features(spark, awkward_source, output=str(tmp_path)).columns
        for _ in range(2)
    ][0]
    saved = spark.read.parquet(f"{tmp_path}/decision_features.parquet").select(columns)
    assert_matches_sql(saved, jobs.decision_features, awkward_source)
    assert all("/log_date=" in file for file in saved.inputFiles())


def test_a_load_of_mixed_days_writes_one_file_for_a_small_day(
    spark, awkward_source, tmp_path
):
    mixed = Warehouse(spark, awkward_source)["loan_snapshots"].repartition(6)
    files = load_snapshot_days(spark, [mixed], str(tmp_path)).inputFiles()
    assert len(files) == len({Path(file).parent for file in files})
