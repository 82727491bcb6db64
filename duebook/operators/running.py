"""Skew-tolerant running aggregates and as-of joins.

A window partitioned by key sorts all of a key's rows in one task, which is fine except for hot keys. Those are
pre-aggregated to one row per position and split into blocks of positions. Each block is seeded with a carry-in row
holding the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from duebook.functions.dates import epoch_micros, timedelta_to_micros
from duebook.functions.numbers import floor_div
from duebook.operators.joins import any_null, find_hot_keys, union_by_name
from duebook.sources.scratch import materialize

TIME_BLOCK_MICROS = timedelta_to_micros(timedelta(minutes=10))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    block_size: int,
) -> DataFrame:
    """Add ``<column>_before`` for each aggregation, computed over the key's rows at a strictly lower position.

    ``position_col`` must be a non-null integer column. ``aggregations`` maps each column to a function that can
    re-aggregate its own partial results, such as ``sum``, ``min`` or ``max``. The result is null when no preceding
    row has a value.
    """
    keys = list(keys)
    output_cols = [f"{column}_before" for column in aggregations]
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in aggregations.items()
    ]

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str, aliases: Iterable[str]
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return [
            aggregations[column](column).over(window).alias(alias)
            for column, alias in zip(aggregations, aliases)
        ]

    hot_keys_df = find_hot_keys(df, keys)
    cold_rows_df = df.join(hot_keys_df, keys, "left_anti")
    hot_rows_df = df.join(hot_keys_df, keys, "left_semi")

    block_keys = [*keys, "_block"]
    position_aggs_df = (
        hot_rows_df.groupBy(*keys, position_col)
        .agg(*agg_exprs)
        .withColumn("_block", floor_div(position_col, block_size))
    )
    carry_in_position = (col("_block") * block_size - 1).alias(position_col)
    carry_in_df = (
        position_aggs_df.groupBy(*block_keys)
        .agg(*agg_exprs)
        .select(
            *block_keys,
            carry_in_position,
            *aggregate_preceding(keys, "_block", aggregations),
        )
    )
    running_aggs_df = (
        union_by_name(
            [position_aggs_df.withColumn("_is_point", lit(True)), carry_in_df]
        )
        .select(
            *keys,
            position_col,
            "_is_point",
            *aggregate_preceding(block_keys, position_col, output_cols),
        )
        .filter("_is_point")
        .drop("_is_point")
    )
    # Both sides are shuffled solely for this join, so AQE can split the partition of a skewed position.
    hot_results_df = hot_rows_df.join(running_aggs_df, [*keys, position_col])
    return cold_rows_df.select(
        "*", *aggregate_preceding(keys, position_col, output_cols)
    ).unionByName(hot_results_df)


def join_as_of(
    df: DataFrame, history_df: DataFrame, key: str, time_col: str, history_time_col: str
) -> DataFrame:
    """Left join each row to the latest ``history_df`` record with the same key at or before its timestamp.

    Timestamp ties are broken by comparing the remaining history columns in order and taking the greatest record.
    """
    history_cols = [
        history_time_col,
        *[
            column
            for column in history_df.columns
            if column not in (key, history_time_col)
        ],
    ]
    # Add one microsecond so that the exclusive window bound includes records at the row's own timestamp.
    probe_df = df.withColumn("_at", epoch_micros(time_col) + 1)
    history_records_df = history_df.select(
        key,
        epoch_micros(history_time_col).alias("_at"),
        struct(*history_cols).alias("_fact"),
    )
    timeline_df = materialize(union_by_name([probe_df, history_records_df]))
    has_null_key_or_time = any_null([key, "_at"])
    as_of_df = with_preceding_aggregates(
        timeline_df.filter(~has_null_key_or_time),
        [key],
        "_at",
        {"_fact": F.max},
        TIME_BLOCK_MICROS,
    )
    return (
        union_by_name([as_of_df, timeline_df.filter(has_null_key_or_time)])
        .filter(isnull("_fact"))
        .select(*df.columns, "_fact_before.*")
    )
