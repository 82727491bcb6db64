"""Test vectorized tokenization and hashing against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.words import HashIndex, Words, apply_text_udf, chunk_texts

WORDS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\x00",
        "a\x00",
        "x" * 8,
        "x" * 9,
        "x" * 60,
        "x" * 60 + "y",
    ]
)
TEXTS = st.none() | st.lists(WORDS | st.sampled_from(" \t\n "), max_size=40).map(
    "".join
)


def hashes_match_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=6))
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    words = Words.spaced(pa.array(["before the slice", *texts], pa.string())[1:])
    expected_tokens = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected_tokens]
    assert hashes_match_one_to_one(words.hashes().tolist(), sum(expected_tokens, []))

    expected_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        - {()}
        for tokens in expected_tokens
    ]
    hashed_sets = [set(shingles.tolist()) for shingles in words.shingle_sets(5)]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


def test_plain_tokenizer_ignores_unicode_case_and_punctuation():
    words = Words.plain(
        pa.array(["«ÉCOLE»—STRASSE, it’s 🙂東京", "école straße it s 東 京", "東"])
    )
    assert words.counts.tolist() == [6, 6, 1]
    assert words.hashes()[:6].tolist() == words.hashes()[6:12].tolist()


def test_hash_index_returns_all_matches_for_duplicate_hash():
    positions, entries = HashIndex(np.array([7, 2**63, 7], np.uint64)).find(
        np.array([1, 7, 2**63, 8], np.uint64)
    )
    assert list(zip(positions.tolist(), entries.tolist())) == [(1, 0), (1, 2), (2, 1)]


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    """The input is intentionally malformed UTF-8."""
    malformed_df = spark.sql("SELECT CAST(X'61FF62C3' AS STRING) AS text")
    assert (
        malformed_df.select(
            apply_text_udf(lambda texts: Words.plain(texts).counts, "long", "text")
        ).first()[0]
        == 2
    )


def test_chunks_cover_batch_without_splitting_long_texts():
    chunks = chunk_texts(pa.array(["x" * 3_000_000, None, "", "y" * 600_000, "z"]))
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 1), (1, 4), (4, 5)]
