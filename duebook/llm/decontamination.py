"""Detect exact and near-duplicate benchmark items in documents, so that a model is not evaluated on its training data.

The benchmark is indexed and shipped to the executors, so document text is scanned in place and never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from duebook.llm.corpus import staged
from duebook.llm.edit_index import EditIndex
from duebook.llm.words import Words, apply_text_udf
from duebook.operators.joins import join_skewed, union_by_name

_PASSAGES_SCHEMA = (
    "array<struct<item_id: long, edits: int, first_word: long, end_word: long>>"
)
_MAX_EMBEDDINGS = 64
_RECALL_TRIALS = 2_000
_TRIAL_WORDS = 1_000_000


def build_passage_finders(
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.95,
    min_words: int = 5,
    index_bytes: int = 8 << 20,
    seed: int = 0,
) -> Iterator[Column]:
    """Yield one column of matching passages in ``text`` per benchmark partition of about ``index_bytes``.

    A passage matches if its word-level edit distance to an item is at most ``edit_rate`` of the item's length; case and
    punctuation are ignored. Every reported passage is verified exactly, and exact matches are never missed. Embeddings
    are added until items with the maximum allowed edits are found at the target ``recall``.

    Items with fewer than ``min_words`` words are too short to be distinctive and are ignored, as are items with a null
    id or text. Null and empty texts match nothing. Ties in edit distance go to the earliest passage.
    """
    if not 0 <= edit_rate < 0.5:
        raise ValueError("edit_rate must lie in [0, 0.5)")
    for partition in _partition_benchmark(benchmark, index_bytes):
        yield _build_passage_finder(
            partition, edit_rate, recall, max(min_words, 1), seed
        )


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the ``edits``, ``first_word`` and ``end_word`` of the best match per ``doc_id`` and ``item_id``.

    ``options`` are passed to ``build_passage_finders``. Duplicate rows in either input produce a single output row;
    other columns are ignored.
    """
    match_dfs = [
        staged(
            documents.select("doc_id", passages.alias("passages")).select(
                "doc_id", inline("passages")
            )
        )
        for passages in build_passage_finders(benchmark, **options)
    ]
    best_match = F.min(struct("edits", "first_word", "end_word")).alias("best")
    return (
        union_by_name(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the closest passage (null if none) for each row.

    Each row is evaluated on its own text, even if its id is null or duplicated. Ties in edit distance go to the
    smallest ``item_id``. ``options`` are passed to ``build_passage_finders``; other columns are ignored.
    """

    def to_sort_key(passage: Column) -> Column:
        return struct(
            *[
                passage[field].alias(field)
                for field in ("edits", "item_id", "first_word", "end_word")
            ]
        )

    n_items = size(array_distinct(col("passages")["item_id"])).cast("long")
    summary_df = _find_passages_per_row(
        documents, build_passage_finders(benchmark, **options)
    ).select(
        "row.doc_id",
        n_items.alias("n_items"),
        array_min(transform("passages", to_sort_key)).alias("closest"),
    )
    return summary_df.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows whose own text has no match from ``build_passage_finders``, preserving all columns."""
    for partition_id, passages in enumerate(
        build_passage_finders(benchmark, **options)
    ):
        # Materialize between benchmark partitions so that a task never holds more than one index.
        documents = (staged(documents) if partition_id else documents).filter(
            size(passages) == 0
        )
    return documents


def _find_passages_per_row(
    documents: DataFrame, finders: Iterator[Column]
) -> DataFrame:
    """Collect all finders' ``passages`` per ``row``. The first scan keeps every row, later scans only matching rows."""
    # Use a struct as the join key: unlike a bare id, it equals itself even when the id is null.
    row_key = struct("doc_id", xxhash64("text").alias("text_key")).alias("row")
    result_df = staged(documents.select(row_key, next(finders).alias("passages")))
    for finder in finders:
        hits_df = staged(
            documents.select(row_key, finder.alias("more"))
            .filter(size("more") > 0)
            .dropDuplicates(["row"])
        )
        passages = coalesce(concat("passages", "more"), "passages").alias("passages")
        result_df = staged(
            join_skewed(result_df, hits_df, ["row"], "left").select("row", passages)
        )
    return result_df


def _partition_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    items_df = benchmark.select(col("item_id").cast("long"), "text").dropna()
    num_partitions = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / index_bytes
    )
    for partition_id in range(num_partitions):
        partition_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        ).distinct()
        yield partition_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _build_passage_finder(
    benchmark: pa.Table, edit_rate: float, recall: float, min_words: int, seed: int
) -> Column:
    words = Words.plain(benchmark["text"].combine_chunks())
    valid_indices = np.flatnonzero(words.counts >= min_words)
    if not len(valid_indices):
        return array().cast(_PASSAGES_SCHEMA)
    hashes = words.hashes()
    item_ids = benchmark["item_id"].to_numpy()[valid_indices].tolist()
    spans = [
        slice(words.bounds[item], words.bounds[item + 1]) for item in valid_indices
    ]
    # Corpus frequencies are unavailable, so use word length as a proxy for rarity.
    longest_first = [np.argsort(-words.lengths[span], kind="stable") for span in spans]
    index = build_calibrated_index(
        [hashes[span] for span in spans], longest_first, edit_rate, recall, seed
    )

    def find_passages(texts: pa.Array) -> list[list[tuple]]:
        text_words = Words.plain(texts)
        matches = index.search(text_words.hashes(), text_words.counts)
        return [
            [(item_ids[item], *passage) for item, passage in passages.items()]
            for passages in matches
        ]

    return apply_text_udf(find_passages, _PASSAGES_SCHEMA, "text")


def build_calibrated_index(
    items: list[np.ndarray],
    rarity_order: list[np.ndarray],
    edit_rate: float,
    recall: float,
    seed: int,
) -> EditIndex:
    """Build an index with enough embeddings to reach the target ``recall`` on randomly edited items."""
    rng = np.random.default_rng(seed)
    embeddings = 1
    index = EditIndex(items, rarity_order, edit_rate, embeddings, seed)
    sampled_items = rng.integers(len(items), size=_RECALL_TRIALS)
    sampled_items = sampled_items[
        : 1
        + np.searchsorted(
            np.cumsum([len(items[item]) for item in sampled_items]), _TRIAL_WORDS
        )
    ]
    variants = [
        _apply_random_edits(items[item], index.max_edits[item], rng)
        for item in sampled_items
    ]
    while index.recall(variants, sampled_items) < recall:
        embeddings += 1 + embeddings // 6
        if embeddings > _MAX_EMBEDDINGS:
            raise ValueError(
                f"a recall of {recall} is out of reach at an edit rate of {edit_rate}; lower either"
            )
        index = EditIndex(items, rarity_order, edit_rate, embeddings, seed)
    return index


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of the item with ``num_edits`` random word deletions, substitutions or insertions."""
    positions = rng.choice(len(item), num_edits, replace=False)
    repeats = np.ones(len(item), np.int64)
    repeats[positions] = rng.integers(3, size=num_edits)
    words = np.repeat(item, repeats)
    new_positions = (np.cumsum(repeats) - repeats)[positions[repeats[positions] > 0]]
    words[new_positions] = rng.integers(1, 2**64, len(new_positions), np.uint64)
    return words
