"""Weekly full refresh of the two persisted risk tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from duebook.functions.numbers import exact_sum
from duebook.plans.managers.overdue import OVERDUE_TABLE, build_overdue_accounts
from duebook.plans.managers.scorecard import SCORECARD_TABLE, build_scorecard
from duebook.sources.tables import output_folder, replace_table
from duebook.sources.warehouse import Source, Warehouse


def weekly_risk_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    database: str | None = None
) -> DataFrame:
    """Rebuild ``manager_risk`` and ``overdue_accounts``, and return control totals read from the saved tables.

    Both query plans are built before either table is written, which validates every source schema up front. Each
    table is then fully overwritten from the sources, so the job is idempotent and an interrupted run can be rerun.
    """
    tables = Warehouse(spark, source)
    scorecard = build_scorecard(tables)
    overdue = build_overdue_accounts(tables)
    folder = output_folder(spark, output)
    saved_scorecard = replace_table(scorecard, folder, SCORECARD_TABLE, database)
    saved_overdue = replace_table(overdue, folder, OVERDUE_TABLE, database)
    return _compute_control_totals(
        saved_scorecard, SCORECARD_TABLE, "max_dpd"
    ).unionByName(_compute_control_totals(saved_overdue, OVERDUE_TABLE, "dpd"))


def _compute_control_totals(
    df: DataFrame, table_name: str, dpd_column: str
) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("manager_id").alias("managers"),
        *[
            exact_sum(amount_col).alias(amount_col)
            for amount_col in ("principal", "outstanding")
        ],
        F.max(dpd_column).alias("max_dpd"),
    )
