"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A classifier scores each text independently. The scores are then aggregated to estimate the rate of good documents per
host and per path within a host. Each path's rate is shrunk towards its host's, and each host's towards the corpus mean,
with the amount of shrinkage estimated from the variance at each level. The result replaces the classifier's prior, so
the site prior decides borderline texts, strong text evidence outweighs it, and sites with few documents have little
effect.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from duebook.llm.corpus import sample_labelled_documents, staged
from duebook.llm.logistic import LogisticModel, fit_logistic, probability
from duebook.llm.words import Words, apply_text_udf, run_start_mask
from duebook.operators.joins import find_hot_keys_from_counts, join_skewed

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&<>@^~=+_\\",
    b"|",
    b"!",
    b".?",
    b",;:",
    b"(){}[]/",
    b"\n",
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 7
_PRIOR_GOOD_RATE = 0.9
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MIN_SHARE = 0.001


class ShrinkageParams(NamedTuple):
    """Corpus-wide rate of good documents, and the prior strengths (pseudo-counts) at the host and path levels."""

    mean: float
    host_strength: float
    path_strength: float


def url_host(url: Column) -> Column:
    """Extract the lowercase host without a leading ``www.`` or ``m.``, or null if the URL has no host."""
    host = regexp_extract(
        url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.|m\.)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(url, r"://[^/?#]*/([^/?#]+)/", 1)


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> LogisticModel:
    """Train a classifier on the full text of up to ``max_labelled`` documents whose ``labels.quality`` is 0 or 1.

    Null labels are ignored and duplicate ids count once. With no labels, the classifier predicts 0.9 for every text.
    """
    labelled = sample_labelled_documents(
        documents.select("doc_id", "text"), labels, "quality", max_labelled
    )
    with_features = labelled.withColumn(
        "shape", apply_text_udf(text_shapes, "array<float>", "text")
    )
    sample = (
        with_features.groupBy("doc_id", "label")
        .agg(F.min("shape").alias("shape"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, _NUM_FEATURES)
    )
    return fit_logistic(
        features, sample["label"].to_numpy(), _PRIOR_GOOD_RATE, ridge=1.0
    )


def score_quality(
    documents: DataFrame, classifier: LogisticModel, host: Column, path: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability that it is good), ``text_score`` and ``site_prior``.

    Site priors are estimated from all documents. For web pages, derive ``host`` and ``path`` with ``url_host`` and
    ``url_section``.

    A null text is treated as empty, a null path as the host's top level, and a null host falls back to the corpus
    prior. Duplicate rows are counted and returned separately. Other columns are ignored.
    """
    site_cols = [
        host.cast("string").alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
    ]
    with_features = documents.select(
        "doc_id",
        *site_cols,
        apply_text_udf(text_shapes, "array<float>", "text").alias("shape"),
    )
    log_odds = classifier.log_odds([col("shape")[idx] for idx in range(_NUM_FEATURES)])
    return combine_with_site_priors(
        staged(
            with_features.select("doc_id", "host", "path", log_odds.alias("log_odds"))
        )
    )


def combine_with_site_priors(predictions: DataFrame) -> DataFrame:
    """Compute the output of ``score_quality`` from any classifier's calibrated predictions.

    ``predictions`` must have ``doc_id``, ``host``, a non-null ``path`` and ``log_odds``.

    Priors are leave-one-out to avoid double counting: a path's prior comes from the other paths of its host, and a
    document's from that prior and the other documents of its path.
    """
    scored = predictions.select(
        "doc_id",
        "host",
        "path",
        "log_odds",
        probability(col("log_odds")).alias("text_score"),
    )
    n = col("n")
    good = col("good")
    text_score = col("text_score")
    path_stats = staged(
        scored.groupBy("host", "path").agg(
            count("*").cast("double").alias("n"),
            F.sum(text_score).alias("good"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    mean, host_strength, path_strength = estimate_shrinkage(path_stats)

    # Cap each path's effective sample size in the host estimate at ``path_strength`` documents.
    discount = path_strength / (n + path_strength)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(discount * n).alias("host_n"), F.sum(discount * good).alias("host_good")
    )
    host_weight = host_strength + col("host_n") - discount * n
    host_prior = (
        host_strength * mean + col("host_good") - discount * good
    ) / host_weight
    # The variance of a path's prior is the variance of the host estimate plus the between-path variance.
    prior_cols = [
        host_prior.alias("prior"),
        (1 / (1 / host_weight + 1 / path_strength)).alias("weight"),
    ]
    priors = staged(
        join_skewed(path_stats, host_stats, ["host"]).select(
            "host", "path", n, good, *prior_cols
        )
    )

    joined = join_skewed(
        scored,
        priors,
        ["host", "path"],
        "left",
        hot=find_hot_keys_from_counts(priors, ["host", "path"], "n"),
    )
    path_prior = (col("weight") * col("prior") + good - text_score) / (
        col("weight") + n - 1
    )
    site_prior = coalesce(path_prior, lit(mean))
    score = probability(col("log_odds") + _log_odds(site_prior) - _log_odds(lit(mean)))
    return joined.select(
        "doc_id", score.alias("score"), "text_score", site_prior.alias("site_prior")
    )


def estimate_shrinkage(path_stats: DataFrame) -> ShrinkageParams:
    """Estimate prior strengths from host, path and document variance components (nested ANOVA, method of moments)."""
    n, good = col("n"), col("good")
    host_stats = path_stats.groupBy("host").agg(
        *[F.sum(name).alias(name) for name in ("n", "good", "squares")],
        count("*").alias("paths"),
        F.sum(good * good / n).alias("path_fit"),
        F.sum(n * n).alias("path_sizes"),
    )
    terms = {
        **{
            name: col(name)
            for name in ("n", "good", "squares", "paths", "path_fit", "path_sizes")
        },
        "hosts": lit(1),
        "host_fit": good * good / n,
        "host_sizes": n * n,
        "nested_sizes": col("path_sizes") / n,
    }
    agg_exprs = [
        F.sum(when(isnotnull("host"), term)).alias(name) for name, term in terms.items()
    ]
    totals = host_stats.agg(
        try_divide(F.sum(good), F.sum(n)).alias("mean"), *agg_exprs
    ).first()
    if totals.n is None:
        return ShrinkageParams(
            totals.mean or _PRIOR_GOOD_RATE, _MAX_STRENGTH, _MAX_STRENGTH
        )

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof, 0.0) if dof > 0.5 else 0.0

    def estimate_strength(between_var: float) -> float:
        is_estimable = between_var > 1e-12 and totals.n > totals.paths
        return (
            min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
            if is_estimable
            else _MAX_STRENGTH
        )

    within_var = estimate_variance(
        totals.squares - totals.path_fit, totals.n - totals.paths
    )
    path_excess = (
        totals.path_fit - totals.host_fit - (totals.paths - totals.hosts) * within_var
    )
    between_path_var = estimate_variance(path_excess, totals.n - totals.nested_sizes)
    path_contribution = (
        totals.nested_sizes - totals.path_sizes / totals.n
    ) * between_path_var
    host_excess = (
        totals.host_fit
        - totals.good**2 / totals.n
        - path_contribution
        - (totals.hosts - 1) * within_var
    )
    between_host_var = estimate_variance(
        host_excess, totals.n - totals.host_sizes / totals.n
    )
    return ShrinkageParams(
        totals.mean,
        estimate_strength(between_host_var),
        estimate_strength(between_path_var),
    )


def text_shapes(texts: pa.Array) -> list[np.ndarray]:
    """Extract language-agnostic features from each text: byte class frequencies, length and repetition statistics."""
    class_masks = np.array(
        [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
        float,
    )
    words = Words.spaced(texts)
    hashes, features = words.hashes(), []
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    for content, start, end, trigrams in zip(
        contents, words.bounds, words.bounds[1:], words.shingle_sets(3)
    ):
        word_hashes = hashes[start:end]
        lengths = words.lengths[start:end]
        num_words = max(end - start, 1)
        byte_ratios = (
            class_masks
            @ np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            / max(len(content), 1)
        )
        word_ratios = [
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
            np.count_nonzero(run_start_mask(np.sort(word_hashes))) / num_words,
            max(num_words - 2 - len(trigrams), 0) / num_words,
            np.count_nonzero(lengths <= 3) / num_words,
            1 / num_words,
        ]
        length_features = np.log1p([num_words, lengths.sum() / num_words])
        features.append(
            np.concatenate(
                [np.sqrt(byte_ratios), np.sqrt(word_ratios), length_features]
            ).astype(np.float32)
        )
    return features


def _log_odds(rate: Column) -> Column:
    clipped = greatest(least(rate, lit(1 - _MIN_SHARE)), lit(_MIN_SHARE))
    return log(clipped / (1 - clipped))
