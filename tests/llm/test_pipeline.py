"""Test that each pipeline stage removes exactly the documents injected to trigger it."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duebook.llm.columns import word_count
from duebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_sentences,
    write_corpus,
)
from tests.support import collect_rows

# Made-up words that stand in for insults.
TOXIC_WORDS = "grumblewort snarf blatherhound dreck"


def count_doc_ids(documents_df):
    return Counter(doc_id for (doc_id,) in collect_rows(documents_df, "doc_id"))


def count_indexed_doc_ids(index_df):
    return Counter(
        doc_id
        for row in index_df.collect()
        for doc_id, start in zip(row.doc_ids, row.doc_starts)
        if start >= 0
    )


def test_stages_drop_injected_documents_and_write_mix_to_shards(spark, tmp_path):
    benchmark_item = generate_sentences("item", 36)
    texts = {n: generate_sentences(n, 180) for n in range(240)} | {
        900: None,
        901: "",
        902: EDGE_CASE_TEXTS[-1],
        None: "no id",
    }
    toxic_texts = {
        n: f"{generate_sentences(n, 90)} {TOXIC_WORDS} {generate_sentences(-n, 90)}"
        for n in range(300, 340)
    }
    duplicate_texts = {
        400: texts[1],
        401: texts[2].upper(),
        402: texts[3] + " And a few words more.",
    }
    contaminated_texts = {
        500: f"{generate_sentences(500, 50)} {benchmark_item}",
        501: benchmark_item.upper().replace(". ", " changed ", 1)
        + generate_sentences(501, 300),
    }
    rows = [
        (n, text, "en", "aabc"[(n or 0) % 4])
        for n, text in (
            texts | toxic_texts | duplicate_texts | contaminated_texts
        ).items()
    ]
    rows.append(rows[0])
    source = write_corpus(
        tmp_path,
        labels=[(n, 1, int(n in toxic_texts)) for n in range(330)],
        benchmark=[(0, benchmark_item)],
    )

    documents_df = original_df = make_corpus_df(spark, "documents", rows)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, expected_dropped in zip(
        stages, [toxic_texts, duplicate_texts | {0: texts[0]}, contaminated_texts]
    ):
        counts_before = count_doc_ids(documents_df)
        documents_df = materialize(stage(spark, documents_df, source))
        assert documents_df.dtypes == original_df.dtypes
        assert count_doc_ids(documents_df) == counts_before - Counter(
            expected_dropped.keys()
        )

    mixed_df = materialize(stages[3](spark, documents_df, source))
    assert mixed_df.dtypes == original_df.dtypes
    (total_words,) = documents_df.agg(F.sum(word_count())).first()
    source_shares = dict(
        collect_rows(mixed_df.groupBy("source").agg(F.sum(word_count()) / total_words))
    )
    assert source_shares == pytest.approx(
        {"a": 1 / 6, "b": 2 / 6, "c": 3 / 6}, abs=0.003
    )
    assert count_indexed_doc_ids(stages[4](spark, mixed_df, source)) == count_doc_ids(
        mixed_df
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_pipeline_runs_end_to_end_on_edge_case_and_empty_tables(
    spark, request, tmp_path, tables
):
    index_df = corpus_pipeline.run(
        spark, request.getfixturevalue(tables), str(tmp_path)
    )
    assert (
        index_df.count()
        == json.loads((tmp_path / "manifest.json").read_text())["sequences"]
    )
    assert index_df.isEmpty() == (tables == "empty_corpus")
