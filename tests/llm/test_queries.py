"""Test queries against reference SQL on sample, edge-case and empty tables, and check the plans of UDF-free queries."""

import re

import pytest

from duebook.llm import queries
from duebook.llm.corpus import read_table
from duebook.llm.quality_rules import evaluate_rules
from tests.llm.corpus import assert_matches_sql_file
from tests.support import collect_rows

SQL_FILE_BY_QUERY = {
    queries.document_licenses: "base_license_mentions",
    queries.source_mix: "source_targets",
    queries.page_archive: "page_archive",
    queries.near_duplicates: "near_duplicates",
    queries.rule_verdicts: "base_measurements",
}


@pytest.mark.parametrize("tables", ["sample_source", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_FILE_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    source = request.getfixturevalue(tables)
    assert_matches_sql_file(query(spark, source), SQL_FILE_BY_QUERY[query], source)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.page_texts,
    ],
)
def test_query_returns_one_row_per_input_row(spark, request, query, tables):
    source = request.getfixturevalue(tables)
    result_df = query(spark, source)
    key_col = result_df.columns[0]
    assert collect_rows(result_df, key_col) == collect_rows(
        read_table(spark, source, "pages" if key_col == "page_id" else "documents"),
        key_col,
    )
    assert "score" not in result_df.columns or all(
        0 <= score <= 1 for (score,) in collect_rows(result_df, "score")
    )


def test_license_scan_and_rule_evaluation_avoid_python_udfs_and_shuffles(
    spark, sample_source, capsys
):
    queries.document_licenses(spark, sample_source).explain()
    evaluate_rules(read_table(spark, sample_source, "documents")).explain()
    plans = capsys.readouterr().out
    assert not re.search("EvalPython|InPandas|InArrow|Exchange", plans)
    assert plans.count("ReadSchema: struct<doc_id:bigint,text:string>") == 2
