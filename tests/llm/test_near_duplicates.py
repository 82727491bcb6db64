"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from duebook.llm.corpus import BROADCAST_MAX_IDS_KEY
from duebook.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from duebook.llm.words import generate_odd_constants
from duebook.session import session_settings
from tests.llm.corpus import make_documents_df, make_corpus_df, generate_words
from tests.support import collect_rows


def group_duplicates_brute_force(texts, threshold_percent):
    shingle_sets = [set(zip(*[words[start:] for start in range(5)])) for words in texts]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= threshold_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_near_duplicate_texts():
    """Generate exact copies, near-threshold variants, a long transitive chain, templated pages and unique texts."""
    rng = random.Random(0)
    base = generate_words("base", 200)
    chain = generate_words("chain", 900)
    template = generate_words("template", 100)

    def make_variant(num_edits):
        edit_positions = rng.sample(range(0, 200, 14), num_edits)
        return [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(base)
        ]

    texts = [
        *[generate_words("copied", 50)] * 150,
        *[make_variant(rng.randrange(9)) for _ in range(120)],
        *[chain[start : start + 150] for start in range(0, 750, 10)],
        *[template + generate_words(n, rng.randrange(5, 40)) for n in range(60)],
        *[generate_words(n, 60) for n in range(40)],
    ]
    return rng.sample(texts, len(texts))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(4_000):
        hasher = MinMaxHasher(0.8, 1e-5, seed)
        shingles = generate_odd_constants(4, "set", seed)
        estimates.append(
            np.mean(hasher.signature(shingles[:3]) == hasher.signature(shingles[1:]))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.002)
    assert np.var(estimates) < 0.8 * 0.25 / len(hasher.signature(shingles))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs_comparison(spark, percent):
    texts = generate_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, map(" ".join, texts)), percent
    )
    assert collect_rows(groups_df) == group_duplicates_brute_force(texts, percent)


def test_splitting_candidates_into_many_blocks_preserves_groups(spark, large_scale):
    texts = generate_near_duplicate_texts()
    with session_settings(spark, {BROADCAST_MAX_IDS_KEY: "0"}):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, map(" ".join, texts)), 85, block_documents=6
        )
        assert collect_rows(groups_df) == group_duplicates_brute_force(texts, 85)


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    words = [f"w{n}" for n in range(104)]
    long_words = [f"v{n}" for n in range(100_000)]
    texts = [
        words,
        words[:89],
        words[16:],
        long_words,
        long_words[:-10],
        long_words[:80_000] + [f"u{n}" for n in range(20_000)],
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, map(" ".join, texts)), 85
    )
    assert [
        group_id for _, group_id in collect_rows(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_distinct_texts_of_smallest_id_and_all_columns(spark):
    expected_rows = [
        (1, "a b"),
        (1, "c"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, " "),
        (6, "a b c"),
    ]
    duplicate_rows = [(2, "A  b"), (2, "A  b"), (1, "a b"), (3, None)]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, "documents", duplicate_rows + expected_rows)
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        make_corpus_df(spark, "documents", expected_rows)
    )


def test_heavily_duplicated_row_is_compared_once(spark):
    text = " ".join(f"w{n}" for n in range(14))
    documents_df = spark.range(200_000).selectExpr(
        "least(id, 1) AS doc_id", f"concat('{text}', if(id = 0, ' x', '')) AS text"
    )
    assert collect_rows(
        find_near_duplicate_groups(documents_df), "doc_id", "component_id"
    ) == [(0, 0), (1, 0)]
