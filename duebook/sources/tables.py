"""Output tables: plain Parquet folders that jobs overwrite in full or by partition.

Writes are idempotent, so retrying after a failure does not duplicate data. Each table supports one writer at a time.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from duebook.session import session_settings
from duebook.sources.files import Location
from duebook.sources.scratch import new_scratch_folder
from duebook.sources.warehouse import Source, table_path

# Write a ``_SUCCESS`` marker on completion, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if set, otherwise a new scratch folder for a trial run."""
    return output or new_scratch_folder(spark, "output").path


def resolve_load_folder(spark: SparkSession, output: str | None, source: Source) -> str:
    """Resolve the output folder like ``output_folder``, but reject the source folder.

    Load jobs write a table under the same name as a source table, so sharing a folder would overwrite the source.
    """
    folder = output_folder(spark, output)
    if (
        isinstance(source, str)
        and Location(spark, source).qualified() == Location(spark, folder).qualified()
    ):
        raise ValueError(f"loading into {folder} would overwrite the source")
    return folder


def replace_table(
    rows: DataFrame, folder: str, name: str, database: str | None = None
) -> DataFrame:
    """Overwrite a table with ``rows`` and return a DataFrame that reads the written data.

    If ``database`` is given, it must exist, and the table is also registered in the catalog as ``database.name``.
    """
    spark = rows.sparkSession
    path = table_path(folder, name)
    writer = rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
    if not database:
        writer.parquet(path)
    elif spark.catalog.databaseExists(database):
        writer.saveAsTable(
            f"{database}.{name}",
            format="parquet",
            path=Location(spark, path).qualified(),
        )
    else:
        raise ValueError(f"the catalog has no database {database}")
    return spark.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``replace_table``, raising ``FileNotFoundError`` if it has no ``_SUCCESS`` marker."""
    path = table_path(folder, name)
    if not Location(spark, f"{path}/_SUCCESS").exists():
        raise FileNotFoundError(
            f"{path} is missing or incomplete; run the job that saves it"
        )
    return spark.read.parquet(path)


def overwrite_run_partition(
    rows: DataFrame, folder: str, name: str, database: str, run_date: date
) -> None:
    """Overwrite the ``run_date`` partition of a catalog table stored in ``folder``, even if ``rows`` is empty.

    If the table is not in the catalog, register it and recover any partitions that already exist in the folder.
    """
    spark = rows.sparkSession
    table = f"{database}.{name}"
    if not spark.catalog.tableExists(table):
        location = Location(spark, table_path(folder, name))
        columns_ddl = ", ".join(
            f"{column} {data_type}"
            for column, data_type in [*rows.dtypes, ("run_date", "date")]
        )
        create_table_sql = f"CREATE TABLE {table} ({columns_ddl}) USING parquet PARTITIONED BY (run_date) LOCATION {{path}}"
        spark.sql(create_table_sql, path=location.qualified())
        if location.exists():
            spark.catalog.recoverPartitions(table)
    aligned_df = rows.select(*spark.table(table).drop("run_date").columns)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        spark.sql(
            f"INSERT OVERWRITE {table} PARTITION (run_date = '{run_date}') SELECT * FROM {{rows}}",
            rows=aligned_df,
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*columns).parquet(path)


class DailyTable:
    """A table partitioned by a date column and loaded in whole daily partitions."""

    def __init__(self, spark: SparkSession, folder: str, name: str, day_column: str):
        self._spark = spark
        self._path = table_path(folder, name)
        self._day_column = day_column

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the daily partitions present in ``rows``, leaving the others unchanged.

        Each task writes one file per day it holds, so rebalance unclustered input by day first to avoid small files.
        """
        overwrite_partitions(rows, self._path, self._day_column)

    def empty_days(self, days: Iterable[date], like: DataFrame) -> None:
        """Truncate the existing partitions for ``days``, for a load that covers them but no longer has their rows."""
        existing_partitions = set(Location(self._spark, self._path).children())
        for partition in existing_partitions & {
            f"{self._day_column}={day}" for day in days
        }:
            like.drop(self._day_column).limit(0).write.mode("overwrite").parquet(
                f"{self._path}/{partition}"
            )

    def read(self, schema: StructType) -> DataFrame:
        return read_or_empty(self._spark, self._path, schema)
