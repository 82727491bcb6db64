"""Test benchmark passage matching against a brute-force edit-distance search."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.llm import queries
from duebook.llm.decontamination import (
    find_benchmark_passages,
    detect_contamination,
    drop_contaminated,
)
from duebook.llm.edit_index import EditIndex, find_closest_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_corpus_df,
    generate_words,
)
from tests.support import collect_rows


def reference_edit_distance(item, text, anywhere):
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(item, num_edits, rng):
    words = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["changed"], ["added", words[pos]]])
    return words


def make_benchmark_df(spark, items):
    return make_corpus_df(spark, "benchmark", enumerate(map(" ".join, items)))


def test_alignment_matches_reference_edit_distance():
    rng = np.random.default_rng(0)
    items = rng.integers(3, size=(200, 6))
    regions = rng.integers(3, size=(200, 11))
    for item, region, edits, start, end in zip(
        items, regions, *find_closest_passages(items, regions)
    ):
        assert (
            edits
            == reference_edit_distance(item, region, anywhere=True)
            == reference_edit_distance(item, region[start:end], anywhere=False)
        )


@pytest.mark.parametrize("recall", [0.95, 0.995])
def test_meets_target_recall_at_max_edit_rate(spark, recall):
    rng = random.Random(1)
    items = [
        generate_words(("item", n), rng.choice([14, 20, 35, 60, 150]))
        for n in range(100)
    ]
    edited_items = [
        apply_random_edits(items[n % 100], len(items[n % 100]) * 15 // 100, rng)
        for n in range(600)
    ]
    texts = [
        generate_words(n, rng.randrange(40))
        + passage
        + generate_words(-n, rng.randrange(40))
        for n, passage in enumerate(edited_items)
    ]
    documents_df = make_documents_df(spark, map(" ".join, texts))
    matches = collect_rows(
        find_benchmark_passages(
            documents_df, make_benchmark_df(spark, items), recall=recall
        )
    )
    assert len(matches) >= (1 - 1.5 * (1 - recall) - 0.005) * len(texts)
    for doc_id, item_id, edits, start, end in matches:
        assert item_id == doc_id % 100
        assert (
            edits
            == reference_edit_distance(
                items[item_id], texts[doc_id][start:end], anywhere=False
            )
            <= 0.15 * len(items[item_id])
        )


def test_finds_all_verbatim_and_short_items_without_false_positives(spark):
    rng = random.Random(2)
    items = [generate_words(("item", size), size) for size in range(5, 45)]
    passages = [
        *items,
        *(apply_random_edits(item, 1, rng) for item in items[:7] * 5),
        *(item[::2] for item in items),
    ]
    texts = [
        generate_words(n, n % 7) + passage + generate_words(-n, n % 3)
        for n, passage in enumerate(passages)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text, anywhere=True))
        <= 0.15 * len(item)
    ]
    documents_df = make_documents_df(spark, map(" ".join, texts))
    benchmark_df = make_benchmark_df(spark, items)
    for index_bytes in (1 << 20, 2_000):
        matches_df = find_benchmark_passages(
            documents_df, benchmark_df, index_bytes=index_bytes
        )
        assert collect_rows(matches_df, "doc_id", "item_id", "edits") == expected


def test_matching_ignores_case_and_punctuation_and_never_spans_documents(spark):
    item = generate_words("item", 30)
    texts = [
        " ".join(generate_words(1, 400_000) + item),
        "!! ".join(item).upper(),
        " ".join(item[:15]),
        " ".join(item[15:]),
        " ".join(item * 3),
    ]
    matches_df = find_benchmark_passages(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert collect_rows(matches_df) == [
        (0, 0, 0, 400_000, 400_030),
        (1, 0, 0, 0, 30),
        (4, 0, 0, 0, 30),
    ]


def test_long_items_match_in_full_even_with_all_edits_at_start(spark):
    book = generate_words("book", 100_000)
    chapter = generate_words("chapter", 2_000)
    texts = [
        generate_words(1, 50) + book,
        generate_words(2, 120_000),
        ["changed"] * 300 + chapter[300:],
        chapter[301:],
    ]
    matches_df = find_benchmark_passages(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, [book, chapter]),
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "edits", "end_word") == [
        (0, 0, 0, 100_050),
        (2, 1, 300, 2_000),
    ]


def test_search_returns_first_occurrence_of_each_repeated_item():
    items = list(np.random.default_rng(0).integers(1, 2**63, (2_000, 40), np.uint64))
    index = EditIndex(
        items, [np.arange(40)] * len(items), edit_rate=0.15, embeddings=2, seed=0
    )
    text = np.concatenate(items * 2)
    assert index.search(text, np.array([len(text)])) == [
        {n: (0, 40 * n, 40 * n + 40) for n in range(len(items))}
    ]


def test_preserves_edge_case_and_duplicate_rows_and_ignores_too_short_items(spark):
    item = generate_words("item", 30)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    documents_df = make_corpus_df(
        spark, "documents", [*clean_rows, *[(99, " ".join(item))] * 2]
    )
    benchmark_df = make_benchmark_df(spark, [item, ["one"], [], item])
    with_null_id_df = documents_df.union(
        make_corpus_df(spark, "documents", [(None, " ".join(item))])
    )
    for index_bytes in (1 << 20, 200):
        decontaminated_df = drop_contaminated(
            with_null_id_df, benchmark_df, index_bytes=index_bytes
        )
        assert collect_rows(decontaminated_df) == collect_rows(
            make_corpus_df(spark, "documents", clean_rows)
        )
    flagged_df = detect_contamination(documents_df, benchmark_df).filter("contaminated")
    assert collect_rows(flagged_df, "doc_id", "n_items", "item_id") == [(99, 2, 0)] * 2


@pytest.mark.parametrize("index_bytes", [1 << 20, 200])
def test_rows_with_null_or_duplicate_ids_are_checked_independently(
    spark, large_scale, index_bytes
):
    items = [generate_words(("item", n), 20) for n in range(4)]
    last_item_text = " ".join(items[-1])
    all_items_text = " ".join(word for item in reversed(items) for word in item)
    rows = [
        (None, last_item_text),
        (None, "clean"),
        (1, "clean"),
        (1, None),
        (1, all_items_text),
        (1, all_items_text),
    ]
    result_df = detect_contamination(
        make_corpus_df(spark, "documents", rows),
        make_benchmark_df(spark, items),
        index_bytes=index_bytes,
    )
    no_match = (False, 0, None, None, None, None)
    assert Counter(collect_rows(result_df)) == {
        (None, True, 1, 0, 3, 0, 20): 1,
        (None, *no_match): 1,
        (1, *no_match): 2,
        (1, True, 4, 0, 0, 60, 80): 2,
    }


def test_flags_every_document_containing_a_verbatim_item(spark, sample_source):
    items = [
        text.upper()
        for text in pq.read_table(f"{sample_source}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    documents = pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
    expected_ids = {
        row["doc_id"]
        for row in documents
        if any(map(row["text"].upper().__contains__, items))
    }
    edits_by_doc_id = dict(
        collect_rows(
            queries.benchmark_leaks(spark, sample_source).filter("contaminated"),
            "doc_id",
            "edits",
        )
    )
    assert (
        {doc_id for doc_id, edits in edits_by_doc_id.items() if edits == 0}
        == expected_ids
        != set()
    )
