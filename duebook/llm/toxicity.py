"""Detect toxic passages by finding the maximal-scoring segments of a text.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document. A few words score high and the
rest slightly below zero, so the maximal-scoring segments (Ruzzo and Tompa, 1999) locate clusters of toxic words
regardless of document length. The top score in a clean text of ``n`` words follows an extreme-value distribution
(Karlin and Altschul, 1990): for log-odds, the expected number of segments scoring at least ``s`` is
``K * n * exp(-s)``. This E-value selects the significant passages, whose combined evidence is calibrated into a
probability.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    col,
    exp,
    explode_outer,
    lit,
    log1p,
    size,
    struct,
    transform,
    zeroifnull,
)

from duebook.llm.columns import sanitize_utf8
from duebook.llm.corpus import sample_labelled_documents, staged
from duebook.llm.logistic import LogisticModel, fit_logistic
from duebook.llm.words import (
    HashIndex,
    Words,
    apply_text_udf,
    chunk_texts,
    run_start_mask,
)
from duebook.sources.scratch import scratch_scope

TOXICITY_THRESHOLD = 0.3

Counts = np.ndarray | Column

# Stem lengths in bytes, in lookup order (None is the full word). The last form found in the lexicon sets the score.
_STEM_LENGTHS = (5, 7, None)
# G-test critical value for the association between a word form and the label, at p = 0.0001.
_MIN_SIGNIFICANCE = 15.1
_MIN_LOG_ODDS = 2.0
_PRIOR_TOXIC_RATE = 0.01
_DEDUP_SKETCH_SIZE = 8
_PREDICTION_SCHEMA = "score double, passages array<struct<first_word: long, end_word: long, log_odds: double, e_value: double>>"


def find_maximal_segments(
    positions: list[int], scores: list[float], drift: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start word, exclusive end word, score), in O(len(positions)) time.

    Words at the ascending ``positions`` have the positive ``scores``; all other words score the negative ``drift``.
    """
    stack = []
    total, cursor = 0.0, 0
    for position, score in zip(positions, scores):
        start, low = position, total + drift * (position - cursor)
        total, cursor = low + score, position + 1
        prev_index = len(stack) - 1
        while True:
            # Each segment links to the nearest earlier one with a lower starting total, so none is scanned twice.
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= total:
                break
            start, _, low, _, back_pointer = stack[prev_index]
            del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, cursor, low, total, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


class Lexicon:
    """Word forms that indicate toxicity, scored from their document frequencies in the toxic and clean classes."""

    def __init__(
        self, forms: pa.Table, toxic_total: int, clean_total: int, prior: float
    ):
        self._index = HashIndex(forms["form"].to_numpy().view(np.uint64))
        toxic = forms["toxic"].to_numpy()
        clean = forms["clean"].to_numpy()
        toxic_share = toxic_total / (toxic_total + clean_total)
        # Score variants: leave out one clean document, leave out one toxic document, and use all documents.
        variants = [
            (toxic, np.maximum(clean - 1, 0)),
            (toxic - 1, clean),
            (toxic, clean),
        ]
        score_args = (*np.swapaxes(variants, 0, 1), toxic_share, prior, np.log)
        self._scores = _posterior_log_odds(*score_args) * _is_toxic_indicator(
            *score_args
        )
        background_log_odds = math.log(
            (1 - toxic.sum() / toxic_total) / (1 - clean.sum() / clean_total)
        )
        self.drift = min(background_log_odds, -1e-3)

    def segments(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> list[list[tuple[int, int, float]]]:
        """Return each text's maximal segments. Pass ``train_labels`` for leave-one-out scoring of training texts."""
        variant = (
            np.full(len(words.counts), 2)
            if train_labels is None
            else train_labels.astype(np.int64)
        )
        scores = np.zeros(len(words.lengths))
        for forms in _hash_word_forms(words):
            positions, entries = self._index.find(forms)
            match_scores = self._scores[
                variant[np.searchsorted(words.bounds, positions, "right") - 1], entries
            ]
            scores[positions[match_scores > 0]] = match_scores[match_scores > 0]
        positions = np.flatnonzero(scores)
        return [
            find_maximal_segments(
                (hits - start).tolist(), scores[hits].tolist(), self.drift
            )
            for start, hits in zip(
                words.bounds,
                np.split(positions, np.searchsorted(positions, words.bounds[1:-1])),
            )
        ]


class ToxicityModel:
    """A lexicon, the ``rate`` K of its extreme-value distribution, and a logistic calibration of the evidence."""

    def __init__(
        self,
        lexicon: Lexicon,
        rate: float,
        max_e_value: float,
        calibration: LogisticModel,
    ):
        self.lexicon = lexicon
        self.rate = rate
        self.max_e_value = max_e_value
        self.calibration = calibration

    def verdicts(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        words = Words.plain(texts)
        predictions = []
        for word_count, segments in zip(
            words.counts.tolist(), self.lexicon.segments(words)
        ):
            passages, evidence = _select_significant_segments(
                segments, self.rate * word_count, self.max_e_value
            )
            log_odds = (
                self.calibration.intercept + self.calibration.weights[0] * evidence
            )
            predictions.append(((1 + math.tanh(log_odds / 2)) / 2, passages))
        return predictions


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_forms: int = 200_000,
    prior: float = 1.0,
    max_e_value: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_labelled`` documents whose ``labels.toxic`` is 0 or 1.

    ``prior`` is the weight of the Dirichlet prior, in documents per word form, split in proportion to class size. The
    lexicon keeps the ``max_forms`` most significant forms. Exact and near duplicates count once, and null labels are
    ignored. With no toxic examples, the model finds no passages and scores every text near zero.
    """
    with scratch_scope():
        sample_df = staged(
            sample_labelled_documents(
                documents.select("doc_id", "text"), labels, "toxic", max_labelled
            ).distinct()
        )
        train_df = sample_df.join(
            broadcast(staged(_deduplicate_sample_ids(sample_df))), "doc_id", "left_semi"
        )
        return _calibrate_model(
            _fit_lexicon(train_df, max_forms, prior), train_df, max_e_value
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability that the text is toxic) and significant ``passages``.

    Each passage has ``first_word``, ``end_word``, ``log_odds`` and ``e_value``. Null or empty text has no passages and
    scores the same as any text without toxic words. Rows, including duplicates, are scored independently from their
    full text alone.
    """
    return documents.select("doc_id", _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return apply_text_udf(model.verdicts, _PREDICTION_SCHEMA, "text")


def _select_significant_segments(
    segments: list[tuple], search_space: float, max_e_value: float
) -> tuple[list[tuple], float]:
    """Return the segments with a significant E-value for ``search_space`` (K * n), and their log-scale evidence."""
    candidates = [
        (*segment, search_space * math.exp(-segment[2])) for segment in segments
    ]
    passages = [passage for passage in candidates if passage[3] <= max_e_value]
    return passages, math.log1p(
        sum(passage[2] - math.log(search_space) for passage in passages)
    )


def _hash_word_forms(words: Words) -> Iterator[np.ndarray]:
    return (
        words.hashes(stem_bytes) + np.uint64(salt)
        for salt, stem_bytes in enumerate(_STEM_LENGTHS)
    )


def _posterior_log_odds(
    toxic: Counts, clean: Counts, toxic_share: float, prior: float, log: Callable
) -> Counts:
    """Compute posterior log-odds from count arrays or columns. ``toxic_share`` is the toxic fraction of all counts."""
    return log((toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior))


def _g_statistic(
    toxic: Counts, clean: Counts, toxic_share: float, log: Callable
) -> Counts:
    total = toxic + clean + 1e-9
    return 2 * (
        toxic * log(toxic / total / toxic_share + 1e-9)
        + clean * log(clean / total / (1 - toxic_share) + 1e-9)
    )


def _is_toxic_indicator(
    toxic: Counts, clean: Counts, toxic_share: float, prior: float, log: Callable
) -> Counts:
    has_high_odds = (
        _posterior_log_odds(toxic, clean, toxic_share, prior, log) >= _MIN_LOG_ODDS
    )
    return has_high_odds & (
        _g_statistic(toxic, clean, toxic_share, log) >= _MIN_SIGNIFICANCE
    )


def _deduplicate_sample_ids(sample_df: DataFrame) -> DataFrame:
    """Return the documents that have the lowest id, within their label, for most hashes in their bottom-k sketch.

    Without deduplication, many copies of one toxic text would make every rare word in it look toxic.
    """

    def compute_sketches(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles[:_DEDUP_SKETCH_SIZE].view(np.int64)
            for shingles in Words.spaced(texts).shingle_sets(5)
        ]

    sketch_df = sample_df.withColumn(
        "sketch", apply_text_udf(compute_sketches, "array<long>", "text")
    )
    keys_df = sketch_df.select(
        "doc_id",
        "label",
        size("sketch").alias("size"),
        explode_outer("sketch").alias("key"),
    )
    min_ids_df = (
        keys_df.groupBy("label", "key")
        .agg(F.min(struct("doc_id", "size")).alias("first"))
        .select("first.*")
    )
    return (
        min_ids_df.groupBy("doc_id", "size")
        .count()
        .filter(2 * col("count") > col("size"))
        .select("doc_id")
    )


def _count_word_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each word form, per batch."""
    for batch in batches:
        forms_by_label = {
            True: [np.empty(0, np.uint64)],
            False: [np.empty(0, np.uint64)],
        }
        for chunk in chunk_texts(batch["text"]):
            words = Words.plain(batch["text"][chunk])
            forms = np.column_stack(list(_hash_word_forms(words)))
            for label, doc_forms in zip(
                batch["label"][chunk].to_pylist(), np.split(forms, words.bounds[1:-1])
            ):
                sorted_forms = np.sort(doc_forms, axis=None)
                forms_by_label[label].append(sorted_forms[run_start_mask(sorted_forms)])
        for label in (True, False):
            forms, counts = np.unique(
                np.concatenate(forms_by_label.pop(label)), return_counts=True
            )
            toxic = counts * label
            yield pa.record_batch(
                {"form": forms.view(np.int64), "toxic": toxic, "clean": counts - toxic}
            )


def _fit_lexicon(train_df: DataFrame, max_forms: int, prior: float) -> Lexicon:
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    partial_df = train_df.select(sanitize_utf8(), "label").mapInArrow(
        _count_word_forms, "form long, toxic long, clean long"
    )
    counts_df = staged(partial_df.groupBy("form").agg(*sums))
    toxic_total, clean_total = (
        (total or 0) + 1 for total in counts_df.agg(*sums).first()
    )
    args = (col("toxic"), col("clean"), toxic_total / (toxic_total + clean_total))
    indicators_df = counts_df.filter(_is_toxic_indicator(*args, prior, F.log)).orderBy(
        _g_statistic(*args, F.log).desc(), "form"
    )
    return Lexicon(
        indicators_df.limit(max_forms).toArrow(), toxic_total, clean_total, prior
    )


def _calibrate_model(
    lexicon: Lexicon, train_df: DataFrame, max_e_value: float
) -> ToxicityModel:
    """Fit the extreme-value distribution and the logistic calibration on leave-one-out scores."""

    def score_leave_one_out(texts: pa.Array, labels: pa.Array) -> list[tuple]:
        words = Words.plain(texts)
        segments = lexicon.segments(words, labels.to_numpy(zero_copy_only=False))
        return [
            (count, [score for *_, score in doc_segments])
            for count, doc_segments in zip(words.counts.tolist(), segments)
        ]

    scores_col = apply_text_udf(
        score_leave_one_out, "n_words long, scores array<double>", "text", "label"
    )
    scored_df = staged(
        train_df.select("doc_id", "label", scores_col.alias("scan")).select(
            "doc_id", "label", "scan.*"
        )
    )

    # Maximum-likelihood estimate of K for a unit-scale Gumbel distribution, from each clean document's top score.
    exposure = col("n_words") * exp(-zeroifnull(array_max("scores")))
    rate = 1 / max(
        round(scored_df.filter(~col("label")).agg(avg(exposure)).first()[0] or 1, 6),
        1e-6,
    )
    neg_log_e_values = transform(
        "scores", lambda score: score - F.log(rate * col("n_words"))
    )
    significant = F.filter(neg_log_e_values, lambda x: x >= -math.log(max_e_value))
    evidence = log1p(aggregate(significant, lit(0.0), lambda acc, x: acc + x))
    examples = (
        scored_df.select("doc_id", "label", evidence.alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    calibration = fit_logistic(
        examples["evidence"].to_numpy()[:, None],
        examples["label"].to_numpy(),
        _PRIOR_TOXIC_RATE,
    )
    return ToxicityModel(lexicon, rate, max_e_value, calibration)
