"""Test that the daily run writes one partition per run date and overwrites only that partition."""

from datetime import date, datetime

import pytest

from duebook import clock, jobs
from duebook.plain_sql import get_job_sql
from duebook.plans.loads.daily import REPORTS
from duebook.sources.schemas import SCHEMAS, SchemaError
from duebook.sources.warehouse import Warehouse
from tests.rows import application, make_credit_check, make_loan
from tests.support import assert_same_rows, query, to_sorted_tuples, collect_rows


def test_each_partition_contains_reports_for_its_run_date(spark, awkward_source):
    spark.sql("CREATE DATABASE editions")
    totals_df = jobs.daily_report_catch_up(spark, awkward_source, database="editions")
    row_counts = {
        (str(run_date), report): row_count
        for run_date, report, row_count, *_ in collect_rows(totals_df)
    }
    assert len(row_counts) == 10
    for report in set(REPORTS) - {"weekly_funnel"}:
        for run_date in ("2018-07-31", "2018-08-01"):
            expected = to_sorted_tuples(
                query(
                    awkward_source,
                    get_job_sql(jobs.JOBS[report]).replace("2018-08-01", run_date),
                )
            )
            partition_df = (
                spark.table(f"editions.{report}")
                .filter(f"run_date = '{run_date}'")
                .drop("run_date")
            )
            assert_same_rows(collect_rows(partition_df), expected)
            assert row_counts[run_date, report] == len(expected) > 0
    assert (
        spark.table("editions.manager_risk").count()
        == row_counts["2018-08-01", "manager_scorecard_export"]
    )


def test_run_defaults_to_today_and_empty_rerun_clears_its_partition(
    spark, source_of, monkeypatch
):
    """A table is dropped before the rerun to simulate a session-scoped catalog losing its metadata."""
    monkeypatch.setattr(clock, "now", lambda: datetime(2031, 3, 2, 6))
    source = source_of(
        credit_applications=[
            application(n, product_code=4010, created_at=f"2031-03-01 0{n}:00")
            for n in (1, 2)
        ],
        loan_snapshots=[
            make_loan(1, snapshot_date=day) for day in ("2031-03-02", "2031-03-03")
        ],
        decision_log=[make_credit_check(1, 1, 4)],
    )
    spark.sql("CREATE DATABASE present")
    assert collect_rows(
        jobs.daily_report_run(spark, source, database="present").filter(
            "report > 'multi'"
        )
    ) == [
        (date(2031, 3, 2), "multi_lender_monthly", 1, None, None, None, 4.0),
        (date(2031, 3, 2), "overdue_accounts_export", 0, None, None, None, None),
        (date(2031, 3, 2), "portfolio_summary", 0, None, None, None, None),
        (date(2031, 3, 2), "weekly_funnel", 1, 1, 100.0, 100.0, None),
    ]
    jobs.daily_report_run(
        spark, source, database="present", run_time=datetime(2031, 3, 3)
    )
    spark.sql("DROP TABLE present.weekly_funnel")
    jobs.daily_report_run(spark, source_of(), database="present")
    assert collect_rows(spark.table("present.weekly_funnel"), "run_date") == [
        (date(2031, 3, 3),)
    ]


def test_publishes_nothing_on_source_schema_error(spark, awkward_source):
    warehouse = Warehouse(spark, awkward_source)
    source = {name: warehouse[name] for name in SCHEMAS} | {
        "decision_log": warehouse["decision_log"].drop("scene")
    }
    spark.sql("CREATE DATABASE untouched")
    with pytest.raises(SchemaError):
        jobs.daily_report_run(spark, source, database="untouched")
    assert spark.sql("SHOW TABLES IN untouched").filter("NOT isTemporary").isEmpty()
