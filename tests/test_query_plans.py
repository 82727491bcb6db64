"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from duebook import jobs
from duebook.jobs import JOBS_BY_SUBJECT
from duebook.plans.loads.decisions import make_dedupe_and_partition_step
from duebook.sources.warehouse import Warehouse
from tests.support import collect_rows, count_shuffled_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "subject", ["applications", "products", "customers", "signals", "audits"]
)
def test_reports_avoid_python_udfs_and_non_equi_joins(
    spark, empty_source, large_scale, plan_of, subject
):
    for job in JOBS_BY_SUBJECT[subject]:
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop",
            plan_of(job(spark, empty_source)),
        ), job


def test_portfolio_summary_scans_one_snapshot_once_without_expand(
    spark, sample_source, plan_of
):
    plan = plan_of(jobs.portfolio_summary(spark, sample_source))
    assert plan.count("loan_snapshots.parquet") == 1
    assert "EqualTo(snapshot_date,2018-08-01)" in plan
    assert "Expand" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_source, large_scale, plan_of
):
    plan = plan_of(jobs.product_monthly_volume(spark, sample_source))
    assert "EqualTo(product_line,202013)" in plan
    assert "GreaterThanOrEqual(created_at,2017-12-09T00:00)" in plan
    assert "outstanding_cents" not in plan
    assert "GreaterThanOrEqual(created_at,2018-07-25T00:00)" in plan_of(
        jobs.daily_funnel(spark, sample_source)
    )


def test_reports_prune_date_partitions_written_by_load_jobs(
    spark, awkward_source, tmp_path, plan_of
):
    jobs.snapshot_daily_load(spark, awkward_source, output=str(tmp_path))
    jobs.decision_log_ingest(spark, awkward_source, output=str(tmp_path))
    partition_filters = {
        jobs.snapshot_exposure: "2018-08-01",
        jobs.vintage_curves: "last_day",
        jobs.multi_lender_hits: "2017-11-30",
    }
    for job, condition in partition_filters.items():
        assert re.search(
            f"PartitionFilters: .*{condition}", plan_of(job(spark, str(tmp_path)))
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.multi_lender_hits,
        jobs.multi_lender_monthly,
        jobs.multi_lender_band_risk,
        jobs.feature_coverage,
        jobs.feature_drift,
        jobs.customer_risk_profile,
    ],
)
def test_payloads_are_neither_shuffled_nor_sorted(spark, sample_source, plan_of, job):
    inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput .*", plan_of(job(spark, sample_source))
    )
    assert inputs
    assert not any("payload" in columns for columns in inputs)


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        (jobs.product_orders_by_region, 2),
        (jobs.product_order_ledger, 2),
        (jobs.overdue_loan_owners, 3),
    ],
)
def test_chained_joins_are_not_recomputed(
    spark, sample_source, large_scale, plan_of, job, joins
):
    assert (
        len(
            re.findall(
                r"\) (?:SortMerge|ShuffledHash)Join", plan_of(job(spark, sample_source))
            )
        )
        == joins
    )


def test_load_shuffles_payloads_once_and_drops_duplicates_before_shuffle(
    spark, awkward_source, large_scale
):
    base_df = Warehouse(spark, awkward_source)["decision_log"]
    hot_key_df = base_df.where(col("decision_id") == base_df.first().decision_id)
    log_df = base_df.union(
        hot_key_df.withColumn("copy", explode(sequence(lit(1), lit(500)))).drop("copy")
    )
    deduplicated_df = make_dedupe_and_partition_step(log_df)(log_df)
    assert count_shuffled_rows(deduplicated_df, "payload") <= base_df.count() + 2
    assert collect_rows(deduplicated_df) == collect_rows(base_df.distinct())


def test_only_small_tables_are_broadcast(spark, sample_source, request, plan_of):
    assert "_slice" not in plan_of(jobs.customer_contacts(spark, sample_source))
    request.getfixturevalue("large_scale")
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput .*",
        plan_of(jobs.customer_contacts(spark, sample_source)),
    )
    assert broadcasts
    assert all("_slices" in columns for columns in broadcasts)
