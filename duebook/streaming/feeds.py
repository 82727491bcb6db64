"""Streaming readers for source tables."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.streaming import DataStreamReader

from duebook.sources.files import Location, count_files
from duebook.sources.footers import validate_stored_schema
from duebook.sources.schemas import SCHEMAS
from duebook.sources.tables import SUCCESS_MARKER_OPTIONS
from duebook.sources.warehouse import Source, Warehouse, table_path

DEFAULT_BATCHES = 3


class SourceChangedError(ValueError):
    """Raised when a stream is resumed with a source other than the one its checkpoint was created from."""


def read_parquet_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in the folder ``path``, with the declared schema of ``table``."""
    return _reader(spark, files_per_batch).schema(SCHEMAS[table]).parquet(path)


def open_source_stream(
    spark: SparkSession, source: Source, table: str, state_folder: str, batches: int
) -> DataFrame:
    """Stream a source table for the job that stores its state in ``state_folder``.

    A folder or catalog table is streamed in place, and every run processes all new files. ``batches`` only caps each
    micro-batch at ``1 / batches`` of the files (0 means no limit), and may change between runs.

    A single-file table or batch DataFrame cannot receive new files. It is split into ``batches`` files once, and must
    contain the same rows on every later run. Raises ``SourceChangedError`` if the source differs from the first run's.
    """
    feed_folder = f"{state_folder}/feeds/{table}"
    if isinstance(source, str):
        path = table_path(source, table)
        if not Location(spark, path).is_file():
            num_files = count_files(spark.read.schema(SCHEMAS[table]).parquet(path))
            if num_files:
                validate_stored_schema(spark, table, path)
            _record_or_verify_source(
                spark, feed_folder, f"the folder {Location(spark, path).qualified()}"
            )
            return read_parquet_stream(
                spark, table, path, _get_files_per_batch(num_files, batches)
            )

    source_df = Warehouse(spark, source)[table]
    if source_df.isStreaming:
        return source_df
    if isinstance(source, str) or not isinstance(source[table], str):
        return _replay_as_stream(source_df, table, feed_folder, batches)
    _record_or_verify_source(spark, feed_folder, f"the catalog table {source[table]}")
    return (
        _reader(spark, _get_files_per_batch(count_files(source_df), batches))
        .table(source[table])
        .to(SCHEMAS[table])
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _get_files_per_batch(num_files: int, batches: int) -> int | None:
    return max(num_files // batches, 1) if batches else None


def _record_or_verify_source(
    spark: SparkSession, feed_folder: str, source_description: str
) -> None:
    """Record the source's fingerprint, raising ``SourceChangedError`` if a different one was recorded earlier."""
    fingerprint = hashlib.sha256(source_description.encode()).hexdigest()
    if Location(spark, f"{feed_folder}/origin").children() not in ([], [fingerprint]):
        raise SourceChangedError(
            f"{feed_folder} was not started from {source_description}, so resuming would lose or repeat rows. "
            "Use a new output folder, and deliver a table that grows as a folder of files."
        )
    Location(spark, f"{feed_folder}/origin/{fingerprint}").touch()


def _replay_as_stream(
    source_df: DataFrame, table: str, feed_folder: str, batches: int
) -> DataFrame:
    spark = source_df.sparkSession
    path = f"{feed_folder}/replay"
    row_hash = xxhash64(*source_df.columns, *map(isnull, source_df.columns)).cast(
        "decimal(38,0)"
    )
    row_count, checksum = source_df.agg(count("*"), F.sum(row_hash)).first()
    _record_or_verify_source(
        spark, feed_folder, f"{row_count} fixed rows with the checksum {checksum}"
    )
    if not Location(spark, f"{path}/_SUCCESS").exists():
        writer = source_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / max(batches, 1))
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite").parquet(path)
    return read_parquet_stream(
        spark,
        table,
        path,
        _get_files_per_batch(
            count_files(spark.read.schema(source_df.schema).parquet(path)), batches
        ),
    )
