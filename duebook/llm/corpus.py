"""Corpus table readers and DataFrame helpers shared by several operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from duebook.session import session_settings
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.warehouse import table_path

BROADCAST_MAX_IDS_KEY = "spark.duebook.llm.broadcastIds"
"""Spark config key for the maximum number of document IDs to broadcast to avoid shuffling document text."""

_DEFAULT_BROADCAST_MAX_IDS = 2_000_000


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def compact_write_config(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables zstd compression and shuffle file cleanup after each write."""
    return session_settings(
        spark,
        {
            "spark.sql.parquet.compression.codec": "zstd",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so the result is computed once and survives executor loss."""
    with compact_write_config(rows.sparkSession):
        return materialize(rows)


def stage_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` with ``staged``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(staged, compute())


def join_on_doc_id(
    documents: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow, ``staged`` lookup table on ``doc_id``, using a broadcast if small, else a shuffle."""
    max_broadcast_ids = int(
        documents.sparkSession.conf.get(
            BROADCAST_MAX_IDS_KEY, str(_DEFAULT_BROADCAST_MAX_IDS)
        )
    )
    return documents.join(
        broadcast(lookup_df) if lookup_df.count() <= max_broadcast_ids else lookup_df,
        "doc_id",
        how,
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, keeping all rows with a null ID.

    Duplicate IDs are found first, so text is only compared for those rows.
    """
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = staged(id_counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    unique_df, duplicates_df = (
        join_on_doc_id(documents, duplicate_ids, how).select(documents["*"])
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))


def is_holdout() -> Column:
    """Flag the deterministic 25% holdout split of IDs, whose labels are reserved for evaluation, never training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled IDs by hash and return their documents with a boolean ``label`` column.

    Null labels are ignored, and an ID with conflicting labels is treated as positive.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() < max_rows)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return documents.join(
        broadcast(sampled_labels.orderBy(sample_key, "doc_id").limit(max_rows)),
        "doc_id",
    )
