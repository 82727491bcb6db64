"""Distributed sorting and exact ranking for groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from duebook.functions.numbers import floor_div
from duebook.operators.joins import join_skewed, row_salt
from duebook.sources.scratch import materialize

_NUM_SHARDS = 1_024


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order_by`` and the group size, ``group_rows``. Empty ``keys`` rank globally.

    Keys must be non-null and ``order_by`` must have no ties. Range partitioning balances the rows regardless of group
    size. A row's rank is its position within its group and partition plus the group's row count in earlier partitions.
    The sorted rows are materialized because range boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    materialized_df = materialize(indexed_df)

    group_window = Window.partitionBy(*keys)
    partition_stats_df = materialized_df.groupBy(*keys, "_range").agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    preceding_count = F.sum("_size").over(group_window.orderBy("_range")) - col("_size")
    offsets_df = partition_stats_df.select(
        *keys,
        "_range",
        (preceding_count - col("_first") + 1).alias("_offset"),
        F.sum("_size").over(group_window).alias("group_rows"),
    )
    joined_df = join_skewed(materialized_df, materialize(offsets_df), [*keys, "_range"])
    return joined_df.select(
        *df.columns, (col("_row") + col("_offset")).alias("rank"), "group_rows"
    )


def assign_quantile_bands(
    df: DataFrame, order_by: Sequence[Column], num_bands: int
) -> DataFrame:
    """Add a quantile ``band`` from 1 to ``num_bands``, computed as ``ceil(num_bands * rank / row count)``."""
    band = floor_div(num_bands * col("rank") - 1, col("group_rows")) + 1
    return rank_within_groups(df, [], order_by).select(
        *df.columns, band.cast("int").alias("band")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_by``, ranking first within shards and then across them."""

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return (
            candidates_df.withColumn("_place", row_number)
            .filter(col("_place") <= n)
            .drop("_place")
        )

    shard = pmod(xxhash64(*df.columns), lit(_NUM_SHARDS))
    return keep_top_n(keep_top_n(df, *keys, shard), *keys)


def sort_salted(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys`` plus a salt that spreads hot keys across tasks. The order of ties is unspecified."""
    return df.orderBy(*keys, row_salt(df))
