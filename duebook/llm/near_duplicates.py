"""Near-duplicate detection by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each matches between two
documents with a probability equal to their Jaccard similarity, so a signature needs half the hashing of plain MinHash.
The two never come from the same shingle, which also lowers the variance of the estimate.

Signatures are only used for candidate generation. Documents that match in an LSH band share a *bucket*, and buckets
with the same minimum document id, their *anchor*, form a *neighbourhood*. Each task processes a bounded *tile* of a
neighbourhood, compares the full shingle sets and returns one edge per document, so candidate pairs are never
materialized as rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from duebook.llm.corpus import (
    join_on_doc_id,
    staged,
    stage_with_cleanup,
    deduplicate_documents,
)
from duebook.llm.words import (
    Words,
    generate_odd_constants,
    apply_text_udf,
    run_start_mask,
    splitmix64_mix,
)
from duebook.operators.graph import find_connected_components
from duebook.operators.joins import find_hot_keys_from_counts, join_skewed

_HASHES_PER_BAND = 8
_HASH_BATCH_SIZE = 1_024
_COMPARISON_BATCH_SIZE = 2_048
_BLOCK_SHINGLES_PER_DOCUMENT = 1_000


class MinMaxHasher:
    """LSH hasher with enough bands to keep the false negative rate at similarity ``threshold`` within ``miss_rate``."""

    def __init__(self, threshold: float, miss_rate: float, seed: int = 0):
        min_bands = math.log(miss_rate) / math.log1p(
            -min(threshold**_HASHES_PER_BAND, 0.999)
        )
        # An even band count puts minima and maxima in separate bands, so the values within a band are independent.
        self.bands = 2 * math.ceil(min_bands / 2)
        signature_length = self.bands * _HASHES_PER_BAND
        self._permutations = generate_odd_constants(
            signature_length // 2, "permutation", seed
        ).astype(np.uint32)[:, None]
        self._band_factors = generate_odd_constants(signature_length, "band", seed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a non-empty shingle set under all permutations, followed by its maxima."""
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(odd_hashes), _HASH_BATCH_SIZE):
            permuted = self._permutations * odd_hashes[start : start + _HASH_BATCH_SIZE]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        weighted = self.signature(shingles) * self._band_factors
        return splitmix64_mix(
            weighted.reshape(self.bands, _HASHES_PER_BAND).sum(axis=1)
        ).view(np.int64)


def find_near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_documents: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by a 64-bit
    hash. Every link is verified on the full sets; ``miss_rate`` bounds the probability that a true match never becomes
    a candidate. ``block_documents`` controls task size and does not affect which candidates are compared.

    A text shorter than ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and is never
    linked. Rows with the same id count as one document, and rows with a null id are never linked and always kept. Other
    columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = _compute_sketches(
        texts, MinMaxHasher(percent / 100, miss_rate, seed), shingle_words
    )

    def find_edges(members: DataFrame) -> DataFrame:
        candidates = staged(
            deduplicate_documents(
                join_on_doc_id(texts, members.select("doc_id"), "left_semi")
            )
        )
        return _SimilarityLinker(
            candidates, percent, shingle_words, block_documents
        ).links(members)

    return stage_with_cleanup(lambda: _assign_components(staged(sketches), find_edges))


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the rows with the minimum id in each group from ``find_near_duplicate_groups``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_ids = staged(
        find_near_duplicate_groups(documents, **options)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return deduplicate_documents(
        join_on_doc_id(documents, duplicate_ids, "left_anti").select(documents["*"])
    )


def _compute_sketches(
    texts: DataFrame, hasher: MinMaxHasher, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[tuple]:
        return [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                hasher.buckets(shingles) if len(shingles) else [],
            )
            for shingles in Words.spaced(batch).shingle_sets(shingle_words)
        ]

    sketch_col = apply_text_udf(
        sketch_batch, "n_shingles long, set_key binary, buckets array<long>", "text"
    )
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _assign_components(
    sketches: DataFrame, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    # Deduplicate identical shingle sets first, so any number of exact duplicates costs one row downstream.
    linkable = sketches.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    by_set = linkable.groupBy("set_key", "n_shingles", "buckets")
    unique_sets = staged(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    duplicate_sets = unique_sets.filter(col("copies") > 1).select(
        "set_key", col("doc_id").alias("hub")
    )
    exact_edges = join_skewed(
        linkable.select("doc_id", "set_key"),
        duplicate_sets,
        ["set_key"],
        hot=find_hot_keys_from_counts(unique_sets, ["set_key"], "copies"),
    )

    edges = find_edges(_find_candidate_neighbourhoods(unique_sets))
    components = find_connected_components(
        staged(edges.unionByName(exact_edges.drop("set_key"))), "doc_id", "hub"
    )
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    component_id = coalesce("group_id", "doc_id")
    return shingle_counts.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_candidate_neighbourhoods(unique_sets: DataFrame) -> DataFrame:
    """Return the distinct (``anchor``, ``doc_id``) pairs from all buckets that contain more than one shingle set."""
    entries = unique_sets.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("size")
    )
    shared = staged(buckets.filter(col("size") > 1))
    members = join_skewed(
        entries,
        shared.drop("size"),
        ["bucket"],
        hot=find_hot_keys_from_counts(shared, ["bucket"], "size"),
    )
    return staged(members.select("anchor", "doc_id", "n_shingles").distinct())


class _SimilarityLinker:
    """Verifies candidates by exact Jaccard similarity within each neighbourhood.

    Matches are returned as (``doc_id``, ``hub``) edges; documents with the same ``hub`` are connected.
    """

    def __init__(
        self, texts: DataFrame, percent: int, shingle_words: int, block_documents: int
    ):
        self._texts = texts
        self._percent = percent
        self._shingle_words = shingle_words
        # Fraction of a block that a document occupies; long documents are weighted by shingle count.
        self._load = (
            greatest(col("n_shingles") / _BLOCK_SHINGLES_PER_DOCUMENT, lit(1.0))
            / block_documents
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges between similar members, comparing within blocks first and then across blocks.

        The first pass resolves small neighbourhoods, and most of each large one, in linear time.
        """
        block_counts = members.groupBy("anchor").agg(
            ceil(F.sum(self._load)).alias("blocks")
        )
        multi_block = staged(block_counts.filter(col("blocks") > 1))
        members = join_skewed(members, multi_block, ["anchor"], "left").fillna(
            1, ["blocks"]
        )
        all_blocks = sequence(lit(0), col("blocks") - 1)
        tiles = when(col("doc_id") == col("anchor"), all_blocks).otherwise(
            array(_assign_block("blocks"))
        )
        edges = self._compare(
            members.select("anchor", "doc_id", explode(tiles).alias("tile"))
        )

        if multi_block.isEmpty():
            return edges
        multi_block_members = members.filter(col("blocks") > 1).drop("blocks")
        components = find_connected_components(
            edges, "doc_id", "hub"
        ).withColumnRenamed("group_id", "hub")
        candidates = multi_block_members.join(
            self._loners(multi_block_members), "doc_id", "left_anti"
        ).join(components, "doc_id", "left")
        cross_block_tiles = self._tiles_across_blocks(
            staged(candidates.withColumn("hub", coalesce("hub", "doc_id")))
        )
        return components.unionByName(self._compare(cross_block_tiles))

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return members with too many unique shingles to reach the threshold, such as pages that share a template."""
        shingle_words = self._shingle_words

        def extract_shingles(batch: pa.Array) -> list[np.ndarray]:
            return [
                shingles.view(np.int64)
                for shingles in Words.spaced(batch).shingle_sets(shingle_words)
            ]

        shingle_counts = staged(
            members.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        )
        with_shingles = join_on_doc_id(
            self._texts, shingle_counts, "left_semi"
        ).withColumn(
            "shingles", apply_text_udf(extract_shingles, "array<long>", "text")
        )
        by_shingle = with_shingles.select(
            "doc_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        ).filter("doc_id = last")
        unique_counts = (
            unique_shingles.groupBy("doc_id")
            .agg(count("*").alias("private"))
            .join(shingle_counts, "doc_id")
        )
        return unique_counts.filter(
            100 * col("private") > (100 - self._percent) * col("n_shingles")
        ).select("doc_id")

    def _tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its neighbourhood's largest component (``core``) with all others."""
        component_loads = members.groupBy("anchor", "hub").agg(
            F.sum(self._load).alias("load")
        )
        layouts = component_loads.groupBy("anchor").agg(
            F.max(struct("load", "hub"))["hub"].alias("core"),
            ceil(F.max("load")).alias("core_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        with_layout = join_skewed(
            members, staged(layouts.filter(col("stray_blocks") > 0)), ["anchor"]
        )
        is_non_core = col("hub") != col("core")
        non_core_blocks = col("stray_blocks")
        num_blocks = non_core_blocks + col("core_blocks")
        block_id = when(is_non_core, _assign_block("stray_blocks")).otherwise(
            non_core_blocks + _assign_block("core_blocks")
        )
        partner_blocks = sequence(
            lit(0), when(is_non_core, num_blocks).otherwise(non_core_blocks) - 1
        )
        tile_id = least(block_id, "partner") * num_blocks + greatest(
            block_id, "partner"
        )
        paired = with_layout.withColumn("partner", explode(partner_blocks)).filter(
            col("partner") != block_id
        )
        return paired.select("anchor", "doc_id", tile_id.alias("tile"))

    def _compare(self, tiles: DataFrame) -> DataFrame:
        percent = self._percent
        shingle_words = self._shingle_words

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            shingle_sets = Words.spaced(tile["text"].combine_chunks()).shingle_sets(
                shingle_words
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            intersections = _intersection_sizes(shingle_sets)
            is_similar = 100 * intersections >= percent * (
                sizes[:, None] + sizes - intersections
            )
            np.fill_diagonal(is_similar, False)
            has_match = is_similar.any(axis=1)
            return pa.table(
                {
                    "doc_id": ids[has_match],
                    "hub": _min_reachable_ids(is_similar, ids)[has_match],
                }
            )

        with_text = join_on_doc_id(self._texts, staged(tiles))
        return staged(
            with_text.groupBy("anchor", "tile").applyInArrow(
                find_tile_edges, "doc_id long, hub long"
            )
        )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("anchor", "doc_id"), col(num_blocks_col))


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix of shared shingles times its transpose.

    Only the off-diagonal entries are valid.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    num_shared = int(is_run_start[is_shared].sum())
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, num_shared, _COMPARISON_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [start, start + _COMPARISON_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_COMPARISON_BATCH_SIZE, num_shared - start)),
            np.float32,
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
