"""The scheduled daily job, which writes a ``run_date`` partition of each time-dependent report."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from duebook import clock, codes
from duebook.functions.numbers import exact_sum
from duebook.operators.joins import union_by_name
from duebook.plans.applications.funnel import daily_funnel
from duebook.plans.managers.overdue import overdue_accounts_export
from duebook.plans.managers.scorecard import manager_scorecard_export
from duebook.plans.portfolio.summary import portfolio_summary
from duebook.plans.signals.multi_lender import multi_lender_monthly
from duebook.sources.scratch import new_scratch_folder
from duebook.sources.tables import overwrite_run_partition
from duebook.sources.warehouse import Source

REPORTS = (
    "portfolio_summary",
    "weekly_funnel",
    "overdue_accounts_export",
    "multi_lender_monthly",
    "manager_scorecard_export",
)


def daily_report_run(
    spark: SparkSession,
    source: Source,
    *,
    database: str | None = None,
    run_time: datetime | None = None,
    cutoff: date = clock.CUTOFF,
    test_accounts: Sequence[int] = codes.TEST_ACCOUNTS,
    max_gap_days: int = codes.FOLLOW_UP_GAP_DAYS,
    special_type: int = codes.SPECIAL_ORDER_TYPE,
) -> DataFrame:
    """Write the day's partition of five reports to catalog tables and return control totals read back from them.

    ``run_time`` defaults to now. Each table is partitioned by ``run_date``, and a rerun or restart overwrites only its
    own partition. All sources are validated before anything is written. If ``database`` is omitted, a trial run writes
    to a new database in the shared folder.
    """
    run_time = run_time or clock.now()
    database = database or _create_trial_database(spark)
    run_date = run_time.date()
    common_kwargs = {"run_time": run_time, "test_accounts": test_accounts}
    database_location = spark.catalog.getDatabase(database).locationUri
    report_dfs = [
        portfolio_summary(
            spark,
            source,
            cutoff=cutoff,
            max_gap_days=max_gap_days,
            special_type=special_type,
            **common_kwargs,
        ),
        daily_funnel(spark, source, run_date=run_date, per_user_day=True),
        overdue_accounts_export(spark, source, **common_kwargs),
        multi_lender_monthly(spark, source, run_date=run_date),
        manager_scorecard_export(
            spark,
            source,
            output=database_location,
            database=database,
            run_time=run_time,
        ),
    ]
    for report, df in zip(REPORTS, report_dfs, strict=True):
        overwrite_run_partition(df, database_location, report, database, run_date)
    return compute_control_totals(spark, database, run_date)


def daily_report_catch_up(
    spark: SparkSession,
    source: Source,
    *,
    database: str | None = None,
    run_time: datetime = clock.RUN_TIME,
    cutoff: date = clock.CUTOFF,
) -> DataFrame:
    """Run ``daily_report_run`` for yesterday and today, then rerun yesterday to pick up late-arriving corrections.

    Returns the control totals for both run dates.
    """
    database, yesterday = database or _create_trial_database(
        spark
    ), run_time - timedelta(days=1)
    for timestamp in (yesterday, run_time, yesterday):
        daily_report_run(
            spark, source, database=database, run_time=timestamp, cutoff=cutoff
        )
    return union_by_name(
        compute_control_totals(spark, database, timestamp.date())
        for timestamp in (yesterday, run_time)
    )


def compute_control_totals(
    spark: SparkSession, database: str, run_date: date
) -> DataFrame:
    """Return one row of totals per report for ``run_date``. A sum is null if its column is missing or has no values."""

    def aggregate_report(report: str) -> DataFrame:
        partition_df = spark.table(f"{database}.{report}").filter(
            col("run_date") == run_date
        )

        def first_existing_column(*names: str) -> Column:
            return next(
                (col(name) for name in names if name in partition_df.columns),
                lit(None).cast("long"),
            )

        return partition_df.agg(
            lit(run_date).alias("run_date"),
            lit(report).alias("report"),
            count("*").alias("row_count"),
            F.sum(first_existing_column("approved_users", "approvals")).alias(
                "approved"
            ),
            *[
                exact_sum(first_existing_column(name)).alias(name)
                for name in ("principal", "outstanding")
            ],
            F.sum(first_existing_column("hits").cast("double")).alias("hits"),
        )

    return union_by_name(map(aggregate_report, REPORTS))


def _create_trial_database(spark: SparkSession) -> str:
    name = f"duebook_trial_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_scratch_folder(spark, "database").path,
    )
    return name
