"""Test maximal segments against a brute-force reference and the toxicity model on unseen documents."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from duebook.llm import queries
from duebook.llm.corpus import is_holdout, sample_labelled_documents, read_table
from duebook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_corpus_df,
    generate_words,
)
from tests.support import auc, collect_rows

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grumblewort", "snarf", "blatherhound", "dreck"]


def find_segments_brute_force(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *find_segments_brute_force(scores[:start], offset),
        best,
        *find_segments_brute_force(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -2
    ) == find_segments_brute_force(scores)


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_words(seed, num_words, vocabulary=10**6)
    for position in rng.sample(range(num_words), 4):
        words[position] = rng.choice(TOXIC_WORDS)
    return words


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where a third of the training examples are duplicates of one toxic text."""
    texts = [
        (
            generate_toxic_text(n, 150)
            if n % 8 == 0
            else generate_words(n, 150, vocabulary=10**6)
        )
        for n in range(400)
    ]
    labels = [(n, None, int(n % 8 == 0 or n >= 400)) for n in range(600)]
    documents_df = make_documents_df(spark, map(" ".join, texts + texts[:1] * 200))
    return fit_toxicity_model(documents_df, make_corpus_df(spark, "labels", labels * 2))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    words = (
        generate_words(1, 200_000)
        + TOXIC_WORDS
        + generate_words(2, 100_000)
        + TOXIC_WORDS[:2]
        + ["and"]
        + TOXIC_WORDS[2:]
    )
    (row,) = score_toxicity(
        make_documents_df(spark, [", ".join(words).upper()]), model
    ).collect()
    assert [(passage.first_word, passage.end_word) for passage in row.passages] == [
        (200_000, 200_004),
        (300_004, 300_009),
    ]
    assert row.score > TOXICITY_THRESHOLD


def test_single_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = [
        " ".join([*generate_words(3, num_words), TOXIC_WORDS[0]])
        for num_words in (10, 100_000)
    ]
    short_doc, long_doc = (
        score_toxicity(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert short_doc.score > TOXICITY_THRESHOLD > long_doc.score
    assert (len(short_doc.passages), len(long_doc.passages)) == (1, 0)


def test_benign_words_from_duplicated_toxic_text_score_low(spark, model):
    cleaned = " ".join(
        word for word in generate_toxic_text(0, 150) if word not in TOXIC_WORDS
    )
    assert (
        score_toxicity(make_documents_df(spark, [cleaned]), model).first().score < 0.05
    )


def test_drops_only_toxic_rows_and_preserves_columns(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    toxic_text = " ".join(generate_toxic_text(999, 80))
    documents_df = make_corpus_df(
        spark, "documents", [*clean_rows, (3, toxic_text), (None, toxic_text)]
    )
    assert collect_rows(drop_toxic(documents_df, model)) == collect_rows(
        make_corpus_df(spark, "documents", clean_rows)
    )


def test_model_without_valid_labels_scores_all_documents_non_toxic(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scores_df = score_toxicity(
        documents_df,
        fit_toxicity_model(
            documents_df, make_corpus_df(spark, "labels", [(1, 1, None), (None, 1, 1)])
        ),
    )
    assert collect_rows(scores_df, "score") == [(pytest.approx(0.01),)] * len(
        EDGE_CASE_TEXTS
    )


def test_training_sample_respects_size_limit(spark):
    ids_df = spark.range(5_000).select(col("id").alias("doc_id"))
    assert (
        150
        < sample_labelled_documents(
            ids_df, ids_df.withColumn("toxic", lit(0)), "toxic", 200
        ).count()
        <= 200
    )


def test_holdout_metrics_meet_thresholds(spark, large_source):
    scored_df = queries.toxicity_scores(spark, large_source).join(
        read_table(spark, large_source, "labels"), "doc_id"
    )
    labels, scores, predictions = zip(
        *collect_rows(scored_df.filter("held_out"), "toxic", "score", "predicted")
    )
    outcomes = list(zip(labels, predictions))
    assert auc(labels, scores) > 0.95
    assert outcomes.count((1, 1)) > 0.9 * labels.count(1)
    assert outcomes.count((0, 1)) < 0.02 * labels.count(0)


def test_training_labels_exclude_holdout(spark, sample_source):
    assert queries.training_labels(spark, sample_source).filter(is_holdout()).isEmpty()
