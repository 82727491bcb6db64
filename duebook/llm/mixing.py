"""Mix sources to target weights, matching each source's token budget as closely as possible.

Each source contributes as many full passes over its documents as fit in its budget. The remainder is a subset-sum
problem, solved on the histogram of document lengths rather than on the documents: a source of ``n`` tokens has at most
``sqrt(2n) + 1`` distinct lengths, regardless of its document count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.llm.corpus import staged
from duebook.llm.words import generate_odd_constants
from duebook.operators.ranking import rank_within_groups

# Number of tokens in a budget reserved for the knapsack step that follows proportional sampling.
_KNAPSACK_TOKENS = 1 << 15
_NUM_SALT_BUCKETS = 1_024
_QUOTAS_SCHEMA = "source_key string, size long, source_size long, target double, passes long, extra long"


def assign_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, with sources sorted by code point, nulls last."""
    ranked = rank_within_groups(
        staged(documents.select("source").distinct()), [], [asc_nulls_last("source")]
    )
    weight = lit([float(value) for value in cycle])[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with ``doc_id``, ``size``, its source's ``source_size`` and ``target``, ``taken``,
    ``copies`` and ``source``.

    ``budget`` (by default the sum of ``size``) is allocated to sources in proportion to ``weights``. Each target is
    capped at ``max_passes`` times the source's size, and the excess is redistributed. Per source, ``taken`` sums to the
    rounded target, or as close to it as the lengths of the documents left for the knapsack step allow. Ties between
    documents of equal length are broken by a hash of ``doc_id`` and ``seed``, so the mix is deterministic and
    independent of partitioning.

    A null source is treated like any other, and a source without a weight contributes nothing. A null size counts as
    0, and such documents are never selected. Duplicate rows are treated as separate documents. Other columns are
    ignored.
    """
    sized = staged(_with_token_size(documents, size).drop("row"))
    copies = _with_copy_counts(
        sized, _compute_cell_quotas(sized, weights, budget, max_passes, seed), seed
    )
    taken = (col("size") * col("copies")).alias("taken")
    return copies.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "source"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate full rows as ``plan_mix`` specifies, in pseudo-random order within partitions to spread out copies."""
    sized = _with_token_size(documents, size)
    copies = _with_copy_counts(
        sized, _compute_cell_quotas(sized, weights, budget, max_passes, seed), seed
    )
    replicated = copies.select(
        "doc_id", posexplode(array_repeat("row", col("copies").cast("int")))
    )
    return replicated.sortWithinPartitions(xxhash64("doc_id", "pos", lit(seed))).select(
        "col.*"
    )


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select so that their total length is close to ``budget``.

    ``lengths`` must be positive and ascending, and ``counts`` holds the number of available documents of each length.
    Most of the budget is sampled proportionally, which preserves the length distribution. A bounded knapsack over the
    remaining documents then finds the sum closest to the remainder.
    """
    selected = np.zeros(len(lengths), np.int64)
    fraction = max(budget - _KNAPSACK_TOKENS, 0) / max(int(lengths @ counts), 1)
    carry = 0.0
    for idx in reversed(range(len(lengths))):
        carry += fraction * counts[idx] * lengths[idx]
        selected[idx] = min(carry // lengths[idx], counts[idx])
        carry -= selected[idx] * lengths[idx]

    remainder = budget - int(lengths @ selected)
    # Cap the DP table at twice the remainder: larger sums are no closer to it than selecting nothing.
    reachable = np.zeros(2 * remainder + 1, bool)
    reachable[0] = True
    backpointers = np.zeros((len(reachable), 2), np.int64)
    for idx, bundle_size in _split_into_binary_bundles(
        np.minimum(counts - selected, 2 * remainder // lengths), seed
    ):
        if reachable[remainder]:
            break
        tokens = bundle_size * lengths[idx]
        new_sums = tokens + np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:])
        reachable[new_sums], backpointers[new_sums] = True, (idx, bundle_size)

    reachable_sums = np.flatnonzero(reachable)
    current_sum = reachable_sums[np.abs(reachable_sums - remainder).argmin()]
    while current_sum:
        idx, bundle_size = backpointers[current_sum]
        selected[idx] += bundle_size
        current_sum -= bundle_size * lengths[idx]
    return selected


def _split_into_binary_bundles(
    counts: np.ndarray, seed: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, bundle_size)`` pairs that split each count into 1, 2, 4, ..., visiting counts in seeded order.

    Any number up to a count is the sum of a subset of its bundles.
    """
    for idx in np.argsort(generate_odd_constants(len(counts), "knapsack", seed)):
        remaining, bundle_size = counts[idx], 1
        while remaining > 0:
            yield idx, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size


def _source_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64("doc_id", lit(seed))


def _slice(seed: int) -> Column:
    """Return a salt that splits each (source, length) group into *cells*, since one group may dominate the corpus."""
    return pmod(_sampling_hash(seed), lit(_NUM_SALT_BUCKETS)).alias("slice")


def _with_token_size(documents: DataFrame, size: Column) -> DataFrame:
    tokens = greatest(size.cast("long"), lit(0)).alias("size")
    return documents.select(
        "doc_id", "source", _source_key(), tokens, struct("*").alias("row")
    )


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, budget: float | None, max_passes: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    source_sizes = cells.groupBy("source_key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = staged(source_sizes.join(source_weights, "source_key", "left"))
    cap = col("source_size") * max_passes
    weight = greatest("weight", lit(0.0))
    level = 0.0
    while True:
        is_capped = cap < level * weight
        agg_exprs = [
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ]
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            *map(zeroifnull, agg_exprs)
        ).first()
        next_level = (
            ((total_tokens if budget is None else budget) - capped_tokens)
            / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source_key", "source_size", least(cap, level * weight).alias("target")
            )
        level = next_level


def _compute_cell_quotas(
    sized: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Compute, per cell, the number of full ``passes`` and how many documents get one ``extra`` copy."""

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        passes, remainder = divmod(
            round(histogram["target"][0].as_py()),
            max(histogram["source_size"][0].as_py(), 1),
        )
        non_empty = lengths > 0
        extra = np.zeros(len(lengths), np.int64)
        extra[non_empty] = select_counts_for_budget(
            lengths[non_empty], counts[non_empty], remainder, seed
        )
        return (
            histogram.drop("count")
            .append_column("passes", [passes * non_empty])
            .append_column("extra", [extra])
        )

    cells = staged(sized.groupBy("source_key", "size", _slice(seed)).count())
    histogram = cells.groupBy("source_key", "size").agg(F.sum("count").alias("count"))
    with_targets = histogram.join(
        _compute_source_targets(cells, weights, budget, max_passes), "source_key"
    )
    quotas = staged(
        with_targets.groupBy("source_key").applyInArrow(
            compute_source_quotas, _QUOTAS_SCHEMA
        )
    )
    cell_offset = F.sum("count").over(
        Window.partitionBy("source_key", "size").orderBy("slice")
    ) - col("count")
    return cells.join(quotas, ["source_key", "size"]).withColumn(
        "extra", col("extra") - cell_offset
    )


def _with_copy_counts(sized: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    cell_keys = ["source_key", "size", "slice"]
    row_number = F.row_number().over(
        Window.partitionBy(*cell_keys).orderBy(_sampling_hash(seed), "doc_id")
    )
    with_quotas = sized.select("*", _slice(seed)).join(quotas, cell_keys)
    return with_quotas.withColumn(
        "copies", col("passes") + (row_number <= col("extra")).cast("long")
    )
