"""Validate that every Parquet file in a source table has the declared columns and types.

Spark infers a table's schema from one file and reads columns missing from other files as null, so a malformed file
would otherwise be indistinguishable from one with null values.
"""

from collections.abc import Mapping
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from duebook.sources.files import Location
from duebook.sources.schemas import SCHEMAS, SchemaError, validate_schema

# Sentinel value for each data type, chosen to be far outside the range of real data.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
    "string": "'\U0010fffd missing'",
}


def validate_stored_schema(
    spark: SparkSession,
    table: str,
    path: str,
    filters: Mapping[str, Column] | None = None,
) -> None:
    """Raise ``SchemaError`` if a declared column of ``table`` is missing or has the wrong type in any file at ``path``.

    ``filters`` maps column names to the job's predicates. Partitions they prune are not checked for missing columns.
    """
    storage_path = Location(spark, path)
    if storage_path.is_file():
        _validate_file_schema(spark, table, path, storage_path.version())
        return
    validate_schema(table, _read_merged_schema(spark, table, path))
    (first_error,) = (
        find_missing_columns(spark, table, path, filters or {})
        .agg(F.min("report"))
        .first()
    )
    if first_error is not None:
        raise SchemaError(f"{table}: {first_error}")


def find_missing_columns(
    spark: SparkSession, table: str, path: str, filters: Mapping[str, Column]
) -> DataFrame:
    """Return a ``report`` for each row of a file with missing columns, detected by defaulting them to sentinels.

    For a complete file, the footer statistics rule out the sentinels, so the executors read only the footer. Spark
    cannot use these statistics for ``timestamp_ntz`` columns, so only those columns are read, in a separate scan.
    """
    column_types = {field.name: field.dataType for field in SCHEMAS[table]}
    sentinels = {
        name: _SENTINEL_DEFAULTS[data_type.simpleString()]
        for name, data_type in column_types.items()
    }
    fields = [
        StructField(name, data_type, metadata={"EXISTS_DEFAULT": sentinels[name]})
        for name, data_type in column_types.items()
    ]
    df, partition_columns = spark.read.schema(StructType(fields)).parquet(
        path
    ), _discover_partition_columns(spark, path)
    for name in filters.keys() & set(partition_columns):
        df = df.filter(filters[name])

    def build_reports(columns: list[str]) -> DataFrame:
        missing_predicates = {
            name: f"{name} = {sentinels[name]}"
            for name in columns
            if name not in partition_columns
        }
        errors = concat_ws(
            "; ",
            *[
                when(expr(predicate), f"{name} is missing")
                for name, predicate in missing_predicates.items()
            ],
        )
        report = concat_ws(" in ", errors, "_metadata.file_path").alias("report")
        return df.filter(" OR ".join(["false", *missing_predicates.values()])).select(
            report
        )

    timestamp_columns = [
        name
        for name, data_type in column_types.items()
        if data_type == TimestampNTZType()
    ]
    return build_reports(timestamp_columns).union(
        build_reports([name for name in column_types if name not in timestamp_columns])
    )


@lru_cache(maxsize=256)
def _validate_file_schema(
    spark: SparkSession, table: str, path: str, version: tuple[int, int]
) -> None:
    """Validate a single file's schema, caching successful checks by file ``version``.

    Folders cannot be cached this way because their metadata does not reflect changes within their partitions.
    """
    validate_schema(table, spark.read.parquet(path).schema)


def _read_merged_schema(spark: SparkSession, table: str, path: str) -> StructType:
    """Return the merged schema of all files. The footers are read on the executors."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if (
            "UNABLE_TO_INFER_SCHEMA" in str(error)
            and Location(spark, f"{path}/_SUCCESS").exists()
        ):
            # A partitioned write of an empty DataFrame produces no data files.
            return SCHEMAS[table]
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{table}: its files hold a column with different types"
        ) from error


def _discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    folders = Location(spark, path).names_matching("*=*")
    return (
        [
            folders[0].partition("=")[0].lower(),
            *_discover_partition_columns(spark, f"{path}/{folders[0]}"),
        ]
        if folders
        else []
    )
