"""Schema-validated access to source tables from Parquet folders, catalog tables or DataFrames."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.sources.footers import validate_stored_schema
from duebook.sources.schemas import SCHEMAS, validate_schema

Source = str | Mapping[str, str | DataFrame]
"""A folder containing ``<table>.parquet``, or a mapping from table name to a catalog table name or a DataFrame."""


def table_path(folder: str, table: str) -> str:
    """Return a table's path in ``folder``. Sources and outputs share this layout, so jobs can be chained."""
    return f"{folder}/{table}.parquet"


class Warehouse:
    """The source tables for one run. Each is validated against its declared schema on first access."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def snapshot(self, day: date) -> DataFrame:
        """Return the loan snapshots for ``day``, with partition pruning if the table is partitioned by day."""
        return self._part(
            "loan_snapshots", "snapshot_date", col("snapshot_date") == day
        )

    def decisions(self, start: date | None, end: date | None) -> DataFrame:
        """Return the decisions logged between the optional inclusive bounds, pruning partitions where possible."""
        date_filter = lit(True)
        if start is not None:
            date_filter &= col("log_date") >= start
        if end is not None:
            date_filter &= col("log_date") <= end
        return self._part("decision_log", "log_date", date_filter)

    def _part(self, table: str, column: str, condition: Column) -> DataFrame:
        return self._open(table, {column: condition}).filter(condition)

    def _open(
        self, table: str, filters: Mapping[str, Column] | None = None
    ) -> DataFrame:
        schema = SCHEMAS[table]
        if isinstance(self._source, Mapping):
            name_or_df = self._source[table]
            df = (
                self._spark.table(name_or_df)
                if isinstance(name_or_df, str)
                else name_or_df
            )
            validate_schema(table, df.schema)
            return df.to(schema)
        path = table_path(self._source, table)
        df = self._spark.read.schema(schema).parquet(path)
        validate_stored_schema(self._spark, table, path, filters)
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == schema.names else df.select(*schema.names)
