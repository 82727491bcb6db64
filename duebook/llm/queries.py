"""Queries that run each operator on a folder of ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    size,
    sort_array,
)

from duebook.llm import quality_rules, toxicity, warc
from duebook.llm.columns import word_count
from duebook.llm.corpus import is_holdout, read_table, staged
from duebook.llm.decontamination import detect_contamination
from duebook.llm.html_text import extract_main_text
from duebook.llm.licenses import scan_licenses
from duebook.llm.mixing import assign_cyclic_weights, plan_mix
from duebook.llm.near_duplicates import find_near_duplicate_groups
from duebook.llm.site_quality import fit_quality_classifier, score_quality
from duebook.llm.token_shards import write_token_shards
from duebook.sources.tables import output_folder


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the labels available for training, excluding the holdout set."""
    return read_table(spark, source, "labels").filter(~is_holdout())


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses mentioned in each document, with mention positions for the three most common licenses."""
    mentions = col("base_mentions")
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and return the closest matching passage."""
    return detect_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, source, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents), word_count())


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    documents = read_table(spark, source, "documents")
    model = toxicity.fit_toxicity_model(documents, training_labels(spark, source))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, source, "pages"))


def page_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every page to ``output`` as a WARC record, then read the records back and return their metadata."""
    folder = output_folder(spark, output)
    warc.archive_pages(read_table(spark, source, "pages"), folder)
    return warc.restore_records(spark, folder).select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        col("content_bytes").alias("payload_bytes"),
        col("content_sha1").alias("payload_digest"),
        warc.extract_header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality.

    Documents have no URL, so the ``source`` column is used as the host and ``lang`` as the path.
    """
    documents = read_table(spark, source, "documents")
    classifier = fit_quality_classifier(documents, training_labels(spark, source))
    scores = score_quality(documents, classifier, host=col("source"), path=col("lang"))
    return scores.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).alias("kept"),
        "text_score",
        "site_prior",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold, and whether the document is kept."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), percent=85
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic metrics, its failed rules, and whether it passes the standard policy."""
    rule_results = staged(
        quality_rules.evaluate_rules(read_table(spark, source, "documents"))
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy",
    )


def training_shards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to ``output`` as shuffled token shards, and return the sequence index."""
    return write_token_shards(
        read_table(spark, source, "documents"), output_folder(spark, output)
    )
