"""Helpers for building small source tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.plain_sql import get_job_sql
from duebook.sources.schemas import SCHEMAS

# Force small tables through the large-table code paths, with a non-default session time zone.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.duebook.hotKeyRows": "5",
    "spark.sql.session.timeZone": "America/New_York",
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file of a source table. Omitted columns are null; dates and timestamps may be ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table])

    def coerce_value(name: str, value: object) -> object:
        data_type = schema.field(name).type
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all source tables, leaving those missing from ``tables`` empty."""
    for table in SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, tables.get(table, ()))
    return str(directory)


def make_payload(**values: object) -> str:
    """Build a decision payload from the given values, without quoting or escaping them."""
    return (
        "["
        + ",".join(
            f'{{"name":"{name}","value":{value}}}' for name, value in values.items()
        )
        + "]"
    )


def query(source: str, sql: str) -> pa.Table:
    """Run SQL over a source directory in an in-process DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, rounding the sort key so floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.collect()
    return row.asDict()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Callable, source: str) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL."""
    actual = result_df.toArrow()
    expected = query(source, get_job_sql(job))
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the rows written by shuffles whose schema includes ``column``."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", column, "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the rows read, after data skipping, by file scans that include ``column``."""
    return _sum_plan_metric(df, "FileSourceScanExec", column, "numOutputRows")


def _sum_plan_metric(df: DataFrame, operator: str, column: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        is_match = node_type == operator and column in node.schema().fieldNames()
        node_value = node.metrics().apply(metric).value() if is_match else 0
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_rows_per_file(directory: Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in directory.rglob("part-*.parquet")
    }


class Stop(Exception):
    """Raised to simulate a job being killed."""


def auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties counting as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
