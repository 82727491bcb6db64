"""Skew-tolerant joins based on broadcasting and key salting.

Jobs use a plain join when both sides have a bounded number of rows per key, ``join_skewed`` when only
one side does, and ``join_many_to_many`` when neither does.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_THRESHOLD_CONF = "spark.duebook.hotKeyRows"
"""Session config key: a key with more rows than this threshold is split into salt buckets of about that size."""

_DEFAULT_HOT_KEY_THRESHOLD = 20_000
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 8_192


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(
        lambda left, right: left | right, [isnull(column) for column in columns]
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt computed by hashing the row's values and its partition ID.

    The partition ID spreads even exact duplicates, and unlike a random salt the hash is stable across task retries.
    """
    return xxhash64(*df.columns, spark_partition_id())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df.sparkSession)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, with their salt bucket count in ``_slices``.

    The threshold defaults to the ``HOT_KEY_THRESHOLD_CONF`` setting.
    """
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows", threshold
    )


def find_hot_keys_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    threshold: int | None = None,
) -> DataFrame:
    """Find hot keys from precomputed per-key counts and return them as a broadcast of bounded size.

    Only the ``_MAX_HOT_KEYS`` largest are returned. Any other key holds too small a share of the rows to cause a
    straggler task, and is processed unsalted with the same result.
    """
    threshold = threshold or int(
        counts_df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_CONF, str(_DEFAULT_HOT_KEY_THRESHOLD)
        )
    )
    hot_keys_df = (
        counts_df.filter(col(count_col) > threshold)
        .orderBy(desc(count_col), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    num_buckets = ceil(least(col(count_col) / threshold, lit(_MAX_SALT_BUCKETS)))
    return broadcast(hot_keys_df.select(*keys, num_buckets.alias("_slices")))


def find_hot_join_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find a join's hot keys by the greater of their input and output row counts, and flag each key's larger side."""
    tagged_dfs = [
        df.select(*keys, lit(index == 0).alias("_is_left"))
        for index, df in enumerate((left_df, right_df))
    ]
    left_count = count_if("_is_left")
    right_count = count_if(~col("_is_left"))
    join_cost = greatest(
        left_count.cast("double") * right_count, left_count + right_count
    )
    key_costs_df = (
        union_by_name(tagged_dfs)
        .dropna()
        .groupBy(*keys)
        .agg(
            join_cost.alias("_work"),
            (left_count >= right_count).alias("_left_is_larger"),
        )
    )
    return find_hot_keys_from_counts(key_costs_df, [*keys, "_left_is_larger"], "_work")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)`` for an inner, left, semi or anti join where ``df`` may be skewed.

    The lookup table is broadcast if it is small enough. Otherwise the rows of each hot key are salted, and only that
    key's lookup rows are replicated to each salt bucket.

    Detecting hot keys takes an extra scan of ``df``. If that is expensive, pass ``hot``: the ``find_hot_keys`` result
    for a cheaper table with the same skew. It affects only task balance, never the result.
    """
    keys = list(keys)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot = find_hot_keys(df, keys) if hot is None else hot
    num_buckets = coalesce("_slices", lit(1))
    # Null keys never match, so those rows can go to any salt bucket.
    salt_range = when(any_null(keys), _MAX_SALT_BUCKETS).otherwise(num_buckets)
    salt = pmod(row_salt(df), salt_range)
    salted_df = df.join(hot, keys, "left").withColumn("_slice", salt).drop("_slices")
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = (
        lookup_df.join(hot, keys, "left")
        .withColumn("_slice", all_salts)
        .drop("_slices")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join two possibly skewed inputs, broadcasting ``right_df`` if it fits or else using ``join_salted``."""
    if can_broadcast(right_df):
        return left_df.join(broadcast(right_df), list(keys))
    return join_salted(left_df, right_df, keys, hot)


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join, salting the larger side of each key from ``find_hot_join_keys`` and replicating the smaller side."""
    keys = list(keys)
    hot = find_hot_join_keys(left_df, right_df, keys) if hot is None else hot

    def add_salt(df: DataFrame, is_larger: Column) -> DataFrame:
        num_buckets = coalesce("_slices", lit(1))
        salts = when(is_larger, array(pmod(row_salt(df), num_buckets))).otherwise(
            sequence(lit(0), num_buckets - 1)
        )
        non_null_df = df.dropna(subset=keys).join(hot, keys, "left")
        return non_null_df.select(*df.columns, salts.alias("_slice")).withColumn(
            "_slice", explode("_slice")
        )

    left_is_larger = col("_left_is_larger")
    return (
        add_salt(left_df, left_is_larger)
        .join(add_salt(right_df, ~left_is_larger), [*keys, "_slice"])
        .drop("_slice")
    )


def count_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, each with its number of occurrences.

    Several reports include join fan-out from duplicate rows in their sums. Joining the deduplicated rows and
    weighting by the count gives the same sums without materializing the fan-out.
    """
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))
