"""Helpers for building small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import duebook.llm
from tests.support import assert_same_rows, to_sorted_tuples

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "four words at most",
    "Four  words\nat MOST",
    "a a a a a",
    "a a a a a a",
    "École école İ K straße 東京タワー 🙂 no break\x85here\x1fnor\x00here",
    "same\r\nsame\nsame\n \n \n\nsame\r\n",
    "<|endoftext|> $0 \\ % # * & | < > mit_license",
    "x" * 300_000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """score size count words lines label labels passages verdict sketch slice _slice _slices row col pos target
    copies extra kept component_id hub anchor tile shape host path log_odds payload address head part number slot tokens
    failures found weight source_key n_words edits""".split()


def generate_words(seed: object, num_words: int, vocabulary: int = 3_000) -> list[str]:
    """Generate synthetic words with a Zipf-like distribution: a few are common and most are rare."""
    rng = random.Random(str(seed))
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    ranks = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def generate_sentences(seed: object, num_words: int) -> str:
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from positional row values, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a corpus DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).withColumns(
        {column: lit("own") for column in CONFLICTING_COLUMNS}
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus_df(spark, "documents", enumerate(texts))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def assert_matches_sql_file(result: DataFrame, query_name: str, source: str) -> None:
    """Assert that the leading columns of ``result`` match the schema and rows of ``<query_name>.sql`` run in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(
            connection.sql(
                Path(duebook.llm.__file__).with_name(f"{query_name}.sql").read_text()
            )
        )
    actual = result.select(result.columns[: expected.num_columns]).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
