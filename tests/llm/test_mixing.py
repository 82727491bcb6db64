"""Test budget selection against a brute-force subset-sum search, and mixed output against its plan."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from duebook.llm import queries
from duebook.llm.columns import word_count
from duebook.llm.mixing import (
    assign_cyclic_weights,
    select_counts_for_budget,
    mix_documents,
    plan_mix,
)
from duebook.session import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import collect_rows


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 9), max_size=6), st.floats(0, 1)
)
def test_small_budget_selection_matches_optimal_subset_sum(histogram, budget_fraction):
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    budget, subset_sums = int(budget_fraction * (lengths @ counts)), {0}
    for length in np.repeat(lengths, counts).tolist():
        subset_sums |= {total + length for total in subset_sums}
    selected_counts = select_counts_for_budget(lengths, counts, budget)
    assert all((selected_counts >= 0) & (selected_counts <= counts))
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_trillion_scale_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 100_001)
    counts = 10**13 // (lengths + 300) ** 2
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = select_counts_for_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget > 10**12
    assert np.abs(selected_counts / counts - 0.3).max() < 0.01


def test_redistributes_capped_source_excess_and_excludes_unweighted_source(spark):
    sources = Counter({"small": 1, "middle": 9, None: 50, "unweighted": 10}).elements()
    rows = [(n, None, None, source, 10) for n, source in enumerate(sources)]
    weights_df = spark.createDataFrame(
        [("small", 5.0), ("middle", 1.0), (None, 1.0)], "source string, weight double"
    )
    plan_df = plan_mix(
        make_corpus_df(spark, "documents", rows), weights_df, col("n_chars")
    )
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("taken"), F.max("copies"))
    assert collect_rows(totals_df) == [
        (None, 400.0, 400, 1),
        ("middle", 270.0, 270, 3),
        ("small", 30.0, 30, 3),
        ("unweighted", 0.0, 0, 0),
    ]


def test_sample_mix_meets_every_target(spark, large_source):
    totals_df = (
        queries.source_mix(spark, large_source)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("copies"))
    )
    assert all(
        abs(taken - target) <= 0.5 and copies <= 3
        for _, target, taken, copies in collect_rows(totals_df)
    )


@pytest.fixture
def tied(spark):
    """Return skewed documents that all have the same length and mostly share one source."""
    source_col = when(col("id") < 3_000, "hot").otherwise("other").alias("source")
    return spark.range(3_300).select(
        col("id").alias("doc_id"), source_col, (col("id") * 0 + 7).alias("tokens")
    )


def test_ties_are_broken_only_by_seed_and_spread_across_partitions(
    spark, tied, large_scale
):
    def build_plan(documents_df, seed):
        return plan_mix(
            documents_df, assign_cyclic_weights(documents_df), col("tokens"), seed=seed
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        rows = collect_rows(
            build_plan(tied, 0).select("doc_id", "copies", spark_partition_id())
        )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 500
    planned_copies = [row[:2] for row in rows]
    assert planned_copies == collect_rows(
        build_plan(tied.repartition(5), 0), "doc_id", "copies"
    )
    assert planned_copies != collect_rows(build_plan(tied, 1), "doc_id", "copies")


def test_mix_replicates_edge_case_rows_according_to_plan(spark):
    rows = [
        (n or None, text, None, [None, "a"][n % 4 == 0])
        for n, text in enumerate(EDGE_CASE_TEXTS[::-1])
    ] * 2
    documents_df = make_corpus_df(spark, "documents", rows)
    weights_df = assign_cyclic_weights(documents_df)
    plan_rows = collect_rows(
        plan_mix(documents_df, weights_df, word_count()), "doc_id", "size", "copies"
    )
    assert len(plan_rows) == len(rows) and all(
        copies == 0 for _, size, copies in plan_rows if size == 0
    )
    mixed_df = mix_documents(documents_df, weights_df, word_count())
    rows_by_id = {row[0]: row for row in collect_rows(documents_df)}
    assert mixed_df.columns == documents_df.columns
    assert (
        collect_rows(mixed_df)
        == [
            rows_by_id[doc_id] for doc_id, _, copies in plan_rows for _ in range(copies)
        ]
        != []
    )
