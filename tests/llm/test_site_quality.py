"""Test that site priors adjust classifier scores only as much as the data supports."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from duebook.llm import queries
from duebook.llm.corpus import is_holdout, read_table
from duebook.llm.html_text import extract_main_text
from duebook.llm.logistic import fit_logistic
from duebook.llm.site_quality import (
    combine_with_site_priors,
    estimate_shrinkage,
    fit_quality_classifier,
    score_quality,
    url_host,
    url_section,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, generate_sentences
from tests.support import auc, collect_rows


def simulate_web_corpus(site_effect):
    """Simulate log-odds from a weak but calibrated classifier, plus true labels. One host has a third of the rows."""
    rng = np.random.default_rng(0)
    hosts = np.where(rng.random(30_000) < 1 / 3, 0, rng.integers(1, 200, 30_000))
    paths = rng.integers(5, size=len(hosts))
    site_log_odds = site_effect * (
        np.r_[0, rng.normal(0, 1.5, 199)][hosts]
        + rng.normal(size=(200, 5))[hosts, paths]
    )
    labels = rng.random(len(hosts)) < 1 / (1 + np.exp(-site_log_odds))
    log_odds = 1.5 * (rng.normal(size=len(hosts)) + 1.5 * labels - 0.75)
    site_columns = {"host": hosts.astype(str), "path": paths.astype(str)}
    return (
        pa.table(
            {"doc_id": np.arange(len(hosts)), **site_columns, "log_odds": log_odds}
        ),
        labels,
    )


def test_site_priors_improve_weak_classifier(spark, large_scale):
    corpus_table, labels = simulate_web_corpus(site_effect=1)
    scored_table = (
        combine_with_site_priors(spark.createDataFrame(corpus_table))
        .toArrow()
        .sort_by("doc_id")
    )
    brier_scores = {
        name: np.mean((scored_table[name].to_numpy() - labels) ** 2)
        for name in ("score", "text_score")
    }
    assert brier_scores["score"] < 0.9 * brier_scores["text_score"]


def test_scores_barely_change_without_site_effect(spark):
    scored_df = combine_with_site_priors(
        spark.createDataFrame(simulate_web_corpus(site_effect=0)[0])
    )
    assert (
        scored_df.agg(avg(F.abs(col("score") - col("text_score")))).first()[0] < 0.005
    )


def test_sparse_site_shrinks_to_global_mean_and_new_path_to_host_mean(spark):
    site_sizes = {
        ("lone", "a"): 1,
        ("sparse", "a"): 3,
        ("dense", "a"): 300,
        ("dense", "b"): 1,
        (None, "a"): 300,
    }
    low_quality_rows = [
        (-1 - n, *site, -4.0)
        for n, (site, size) in enumerate(site_sizes.items())
        for _ in range(size)
    ]
    corpus_df = spark.createDataFrame(simulate_web_corpus(site_effect=1)[0])
    scored_df = combine_with_site_priors(
        corpus_df.union(spark.createDataFrame(low_quality_rows, corpus_df.schema))
    ).filter("doc_id < 0")
    priors = dict(collect_rows(scored_df, "doc_id", "site_prior"))
    singleton_prior, sparse_prior, dense_prior, new_path_prior, null_host_prior = (
        priors[-1 - n] for n in range(5)
    )
    assert (
        singleton_prior
        == pytest.approx(null_host_prior)
        == pytest.approx(0.5, abs=0.05)
    )
    assert dense_prior < 0.1 < 0.35 < sparse_prior < singleton_prior
    assert dense_prior < new_path_prior < singleton_prior - 0.1


def test_shrinkage_strengths_match_variance_ratios(spark):
    rng = np.random.default_rng(1)
    hosts = np.repeat(np.arange(1_500), rng.integers(1, 8, 1_500))
    path_means = (
        0.5 + rng.normal(0, 0.1, 1_500)[hosts] + rng.normal(0, 0.05, len(hosts))
    )
    path_scores = [rng.normal(mean, 0.2, rng.integers(1, 60)) for mean in path_means]
    path_stats = [
        (str(host), float(len(scores)), float(scores.sum()), float(scores @ scores))
        for host, scores in zip(hosts, path_scores)
    ]
    path_stats_df = spark.createDataFrame(
        path_stats, "host string, n double, good double, squares double"
    )
    assert estimate_shrinkage(path_stats_df) == pytest.approx((0.5, 4, 16), rel=0.15)


def test_logistic_fit_recovers_known_coefficients_and_handles_separable_labels():
    rng = np.random.default_rng(2)
    features = np.c_[rng.normal(5, 2, 20_000), np.ones(20_000)]
    model = fit_logistic(
        features,
        rng.random(20_000) < 1 / (1 + np.exp(4 - features[:, 0])),
        prior_rate=0.5,
    )
    assert (model.intercept, *model.weights) == pytest.approx((-4, 1, 0), abs=0.15)
    separable_model = fit_logistic(features, features[:, 0] > 6, prior_rate=0.5)
    assert -separable_model.intercept / separable_model.weights[0] == pytest.approx(
        6, abs=0.05
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "HTTPS://user@WWW.Example.org:80/en/7?x=/y/",
        "http://m.example.org/top",
        "not a url",
        None,
    ]
    sites_df = spark.createDataFrame(zip(urls), "url string").select(
        url_host(col("url")), url_section(col("url"))
    )
    assert collect_rows(sites_df) == [
        (None, None),
        (None, ""),
        ("example.org", ""),
        ("example.org", "en"),
    ]


def test_every_row_gets_default_score_without_labels(spark):
    rows = [
        (n or None, text, None, [None, "a"][n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    documents_df = make_corpus_df(spark, "documents", rows)
    labels_df = make_corpus_df(spark, "labels", [(1, None, 1)])
    scored_df = score_quality(
        documents_df,
        fit_quality_classifier(documents_df, labels_df),
        col("source"),
        col("lang"),
    )
    assert collect_rows(scored_df, "score") == [(pytest.approx(0.9),)] * len(rows)


def test_classifier_trained_on_documents_scores_web_pages_with_site_priors(spark):
    texts = [
        (
            generate_sentences(n, 60)
            if n % 2
            else generate_sentences(n, 60).upper().replace(" ", "!! ")
        )
        for n in range(40)
    ]
    documents_df = make_corpus_df(spark, "documents", enumerate(texts))
    label_rows = [(n, n % 2) for n in range(40)]
    classifier = fit_quality_classifier(
        documents_df, make_corpus_df(spark, "labels", label_rows)
    )
    ambiguous_text = f"{texts[0]} {texts[1]}"
    page_rows = [
        (n, f"http://site{n % 4}.example/a/{n}", text)
        for n, text in enumerate([*texts, ambiguous_text, ambiguous_text])
    ]
    articles_df = extract_main_text(
        make_corpus_df(spark, "pages", page_rows)
    ).withColumnRenamed("page_id", "doc_id")
    scored_df = score_quality(
        articles_df, classifier, url_host(col("url")), url_section(col("url"))
    )
    low_quality_site_row, high_quality_site_row = (
        scored_df.filter("doc_id >= 40").orderBy("doc_id").collect()
    )
    assert low_quality_site_row.text_score == high_quality_site_row.text_score
    assert low_quality_site_row.score < 0.5 < high_quality_site_row.score


def test_holdout_auc_and_accuracy_are_high(spark, large_source):
    scored_df = queries.quality_scores(spark, large_source).join(
        read_table(spark, large_source, "labels"), "doc_id"
    )
    labels, scores, predictions = zip(
        *collect_rows(scored_df.filter(is_holdout()), "quality", "score", "kept")
    )
    assert auc(labels, scores) > 0.98
    assert np.mean(np.array(labels) == predictions) > 0.98
