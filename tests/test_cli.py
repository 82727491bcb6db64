"""Test the command-line interface."""

from datetime import date, datetime

from duebook import clock, jobs
from duebook.cli import build_parser, main
from duebook.sources.warehouse import Warehouse
from tests.rows import make_loan
from tests.support import collect_rows


def test_lists_every_job_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.strip().split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert summaries.keys() == jobs.JOBS.keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_parses_options_using_job_parameter_types():
    parse = build_parser().parse_args
    backfill_args = parse(
        "portfolio_summary_backfill --source in --cutoffs 2018-05-31 2018-06-30 --products 4040".split()
    )
    assert backfill_args.cutoffs == [date(2018, 5, 31), date(2018, 6, 30)]
    assert (backfill_args.products, backfill_args.output) == ([4040], None)
    assert (
        parse("manager_scorecard_export --source in --no-refresh".split()).refresh
        is False
    )


def test_run_time_defaults_to_now_unless_overridden(
    spark, source_of, monkeypatch, capsys
):
    monkeypatch.setattr(clock, "now", lambda: datetime(2031, 3, 1, 6, 30))
    snapshot_dates = {1111: "2031-03-01", 2222: "2031-02-28", 3333: "2018-08-01"}
    source = source_of(
        loan_snapshots=[
            make_loan(order_id, snapshot_date=day)
            for order_id, day in snapshot_dates.items()
        ]
    )

    def get_printed_order_ids(*options):
        main(["loans_on_day", "--source", source, *options])
        stdout = capsys.readouterr().out
        return [order_id for order_id in snapshot_dates if str(order_id) in stdout]

    assert get_printed_order_ids() == [1111]
    assert get_printed_order_ids("--run-date", "yesterday") == [2222]
    assert get_printed_order_ids("--run-date", "2018-08-01") == [3333]
    summary_args = build_parser().parse_args("portfolio_summary --source in".split())
    assert (summary_args.run_time, summary_args.cutoff) == (
        datetime(2031, 3, 1, 6, 30),
        clock.CUTOFF,
    )


def test_result_round_trips_through_csv(spark, sample_source, tmp_path):
    main(
        [
            "organization_chart",
            "--source",
            sample_source,
            "--result",
            f"{tmp_path}/chart",
            "--format",
            "csv",
        ]
    )
    written_df = spark.read.csv(f"{tmp_path}/chart", header=True, escape='"')
    assert collect_rows(written_df.fillna("")) == collect_rows(
        jobs.organization_chart(spark, sample_source).fillna("")
    )


def test_reads_sources_from_catalog_database(spark, source_of, capsys):
    spark.sql("CREATE DATABASE sales")
    assignments_df = Warehouse(
        spark, source_of(user_managers=[{"user_id": 5, "manager_id": 777}])
    )["user_managers"]
    assignments_df.write.saveAsTable("sales.user_managers")
    main("customer_manager_lookup --source-database sales --user-id 5".split())
    assert "777" in capsys.readouterr().out
