"""Tests for model performance on holdout months, data leakage, and empty or single-row inputs."""

from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, isnotnull, lit

from duebook import jobs
from duebook.models.clusters import FEATURES
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse
from tests.rows import application, instalment
from tests.support import (
    assert_same_rows,
    auc,
    collect_single_row,
    make_payload,
    query,
    to_sorted_tuples,
    collect_rows,
)

BORROWER_LABELS_SQL = """
    WITH dated AS (SELECT *, min(created_at) OVER (PARTITION BY user_id) AS start FROM repayments)
    SELECT user_id, CASE WHEN start < '2017-12-01' THEN 'train' WHEN start < '2018-03-01' THEN 'test' ELSE 'score' END,
           if(start < '2018-03-01',
              count(*) FILTER (due_on - start::DATE <= 120 AND (dpd >= 30 OR settled_dpd >= 30)) > 0, NULL)
    FROM dated WHERE user_id IS NOT NULL AND start IS NOT NULL GROUP BY user_id, start
"""
BUREAU_SCORES_SQL = """
    WITH scores AS (
        SELECT *, try_cast(regexp_extract(payload, '"bureau_score","value":([0-9]{1,9})[,}]', 1) AS INT) AS score
        FROM decision_log
    )
    SELECT user_id, last(score ORDER BY decided_at, decision_id) FROM scores
    WHERE score IS NOT NULL
      AND decided_at <= (SELECT min(created_at) FROM repayments r WHERE r.user_id = scores.user_id)
    GROUP BY user_id
"""
CURE_LABELS_SQL = """
    WITH days AS (
        SELECT order_id, snapshot_date AS day, max(dpd) AS dpd,
               coalesce(max(dpd) >= 1 AND max(outstanding_cents) > 0, false) AS overdue
        FROM loan_snapshots GROUP BY order_id, day
    )
    SELECT a.order_id, a.day, CASE WHEN a.day < '2018-04-01' THEN 'train' WHEN a.day < '2018-07-01' THEN 'test'
                                   ELSE 'score' END, NOT b.overdue, a.dpd
    FROM days a LEFT JOIN days b ON a.order_id = b.order_id AND b.day = last_day(a.day + 1)
    WHERE a.overdue AND a.day = last_day(a.day)
"""
BEHAVIOUR_FEATURES_SQL = """
    SELECT user_id, ln(count(DISTINCT order_id)), ln(1 + greatest(sum(principal_cents) / 100, 0)),
           count(*) FILTER (outstanding_cents > 0) / count(*), count(*) FILTER (dpd >= 1 OR settled_dpd >= 1) / count(*)
    FROM repayments WHERE user_id IS NOT NULL GROUP BY user_id
"""


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.default_risk_model, BORROWER_LABELS_SQL),
        (
            jobs.cure_propensity_model,
            f"SELECT * EXCLUDE (dpd) FROM ({CURE_LABELS_SQL})",
        ),
        (jobs.borrower_clusters, BEHAVIOUR_FEATURES_SQL),
    ],
    ids=["default", "cure", "clusters"],
)
def test_rows_and_labels_match_sql_and_all_rows_are_scored(
    spark, awkward_source, large_scale, job, sql
):
    rows = collect_rows(job(spark, awkward_source))
    assert_same_rows(
        [row[:-1] for row in rows], to_sorted_tuples(query(awkward_source, sql))
    )
    assert all(
        0 <= row[-1] <= (4 if job is jobs.borrower_clusters else 1) for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.default_risk_model,
        jobs.reject_inference_model,
        jobs.cure_propensity_model,
        jobs.borrower_clusters,
    ],
)
def test_models_handle_empty_and_single_row_inputs(spark, empty_source, source_of, job):
    assert job(spark, empty_source).isEmpty()
    single_row_source = source_of(
        credit_applications=[
            {
                "application_id": 1,
                "user_id": 1,
                "credit_type": 10,
                "created_at": "2017-05-01",
            }
        ],
        repayments=[{"order_id": 1, "user_id": 1, "created_at": "2017-05-01"}],
        loan_snapshots=[
            {
                "order_id": 1,
                "snapshot_date": "2017-05-31",
                "dpd": 3,
                "outstanding_cents": 5,
            }
        ],
    )
    assert 0 <= list(collect_single_row(job(spark, single_row_source)).values())[-1] < 1


def test_default_model_outperforms_bureau_score_on_holdout(
    spark, large_source, tmp_path
):
    test_df = jobs.default_risk_model(spark, large_source, output=str(tmp_path)).where(
        "fold = 'test'"
    )
    user_ids, labels, scores = zip(
        *collect_rows(test_df, "user_id", "is_bad", "probability")
    )
    bureau_scores = dict(to_sorted_tuples(query(large_source, BUREAU_SCORES_SQL)))
    assert auc(labels, scores) > auc(
        labels, [-bureau_scores.get(user_id, 650) for user_id in user_ids]
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)

    metrics = collect_single_row(
        read_table(spark, str(tmp_path), "default_risk_model_metrics")
    )
    assert (metrics["test_rows"], metrics["test_auc"]) == (
        len(user_ids),
        pytest.approx(auc(labels, scores)),
    )
    assembler, regression = PipelineModel.load(f"{tmp_path}/default_risk_model").stages
    assert dict(zip(assembler.getInputCols(), regression.coefficients))["bureau"] < 0


def test_default_model_does_not_leak_future_decisions_or_test_labels(
    spark, sample_source
):
    tables = Warehouse(spark, sample_source)
    decisions = tables["decision_log"]
    repayments = tables["repayments"]
    future_decisions = decisions.withColumns(
        {
            "decided_at": lit("2019-01-01").cast("timestamp_ntz"),
            "payload": lit(make_payload(bureau_score=300)),
        }
    )
    scored = jobs.default_risk_model(spark, sample_source)
    defaulted = repayments.join(
        scored.where("fold <> 'train'"), "user_id", "left_semi"
    ).withColumn("dpd", lit(99))
    modified = {
        "decision_log": decisions.union(future_decisions),
        "repayments": repayments.unionByName(defaulted),
    }
    rescored = jobs.default_risk_model(spark, modified)
    assert_same_rows(
        collect_rows(rescored, "user_id", "probability"),
        collect_rows(scored, "user_id", "probability"),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_gains_table_matches_sorted_test_scores(spark, request, tables):
    source = request.getfixturevalue(f"{tables}_source")
    periods = {"test_from": date(2017, 6, 15), "score_from": date(2018, 3, 1)}
    test_rows = (
        jobs.default_risk_model(spark, source, **periods)
        .where("fold = 'test'")
        .collect()
    )
    test_rows.sort(key=lambda row: (-row.probability, row.user_id))
    boundaries = [len(test_rows) * band // 4 for band in range(5)] if test_rows else []
    expected = []
    for band, (start, end) in enumerate(pairwise(boundaries), start=1):
        scores, labels = zip(
            *[(row.probability, row.is_bad) for row in test_rows[start:end]]
        )
        recall = sum(row.is_bad for row in test_rows[:end]) / sum(
            row.is_bad for row in test_rows
        )
        stats = (
            min(scores),
            len(labels),
            sum(labels),
            np.mean(scores),
            np.mean(labels),
            end / len(test_rows),
            recall,
        )
        expected.append((band, *stats))
    assert_same_rows(
        collect_rows(jobs.default_score_gains(spark, source, bands=4, **periods)),
        expected,
    )


def test_cure_model_outperforms_dpd_and_base_rate_on_holdout(
    spark, large_source, tmp_path
):
    scored = collect_rows(
        jobs.cure_propensity_model(spark, large_source, output=str(tmp_path))
    )
    rows = [
        (*row, sql_row[-1])
        for row, sql_row in zip(
            scored, to_sorted_tuples(query(large_source, CURE_LABELS_SQL)), strict=True
        )
    ]
    base_rate = np.mean(
        [row[3] for row in rows if row[2] == "train" and row[3] is not None]
    )
    cured, scores, dpd = np.array(
        [row[3:] for row in rows if row[2] == "test" and row[3] is not None], float
    ).T
    assert auc(cured, scores) > auc(cured, -dpd)
    assert np.mean((scores - cured) ** 2) < np.mean((base_rate - cured) ** 2)
    metrics = collect_single_row(
        read_table(spark, str(tmp_path), "cure_propensity_model_metrics")
    )
    assert metrics["test_auc"] == pytest.approx(auc(cured, scores))


def test_cure_model_scores_do_not_depend_on_future_snapshots(spark, sample_source):
    cutoff_filter = col("snapshot_date") <= date(2018, 4, 30)
    truncated = {
        "loan_snapshots": Warehouse(spark, sample_source)["loan_snapshots"].where(
            cutoff_filter
        )
    }
    as_of, full = [
        jobs.cure_propensity_model(spark, source).drop("cured")
        for source in (truncated, sample_source)
    ]
    assert_same_rows(collect_rows(as_of), collect_rows(full.where(cutoff_filter)))


def test_clusters_are_compact_and_non_empty(spark, large_source):
    rows = np.array(
        collect_rows(
            jobs.borrower_clusters(spark, large_source), *FEATURES, "cluster_id"
        )
    )
    points = (rows[:, :-1] - rows[:, :-1].mean(axis=0)) / rows[:, :-1].std(axis=0)
    labels = rows[:, -1].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert centroids[:, FEATURES.index("late_share")].argmax() == 4


def test_reject_inference_reduces_selection_bias(spark, source_of):
    """Use synthetic applicants rejected on their bureau score and a latent factor that the model cannot observe."""
    rng = np.random.default_rng(0)
    observed, latent = rng.normal(size=(2, 4_000))
    would_default = rng.random(4_000) < 1 / (1 + np.exp(1.5 + observed + 0.7 * latent))
    approved = observed + latent > -0.5
    log_fields = {"log_date": "2017-06-01", "decided_at": "2017-06-01 00:01"}
    application_fields = {"credit_type": 10, "created_at": "2017-06-01"}
    loan_fields = {"created_at": "2017-06-02", "due_on": "2017-07-02"}
    source = source_of(
        decision_log=[
            {
                "decision_id": n,
                "user_id": n,
                "payload": make_payload(bureau_score=int(650 + 100 * score)),
                **log_fields,
            }
            for n, score in enumerate(observed)
        ],
        credit_applications=[
            {
                "application_id": n,
                "user_id": n,
                "state": 350 if is_approved else 200,
                **application_fields,
            }
            for n, is_approved in enumerate(approved)
        ],
        repayments=[
            {"order_id": n, "user_id": n, "dpd": 30 * would_default[n], **loan_fields}
            for n in np.flatnonzero(approved)
        ],
    )
    scored = (
        jobs.reject_inference_model(spark, source)
        .orderBy("user_id")
        .toArrow()
        .to_pandas()
    )
    assert list(scored.population) == list(np.where(approved, "borrower", "refused"))
    assert auc(would_default[~approved], scored.probability[~approved]) > 0.6
    for score_col, mask in [
        ("inferred_probability", ~approved),
        ("probability", approved | ~approved),
    ]:
        means = scored.loc[mask, ["borrowers_only_probability", score_col]].mean()
        error = (means - would_default[mask].mean()).abs()
        assert error[score_col] < 0.6 * error["borrowers_only_probability"]


def test_applicant_with_null_state_is_not_classified_as_refused(spark, source_of):
    applications = [application(1, state=None), application(2, user_id=2, state=200)]
    scored = jobs.reject_inference_model(
        spark, source_of(credit_applications=applications)
    )
    inferred = scored.select("user_id", "population", isnotnull("inferred_probability"))
    assert collect_rows(inferred) == [(1, "undecided", False), (2, "refused", True)]


def test_reject_inference_check_computes_odds_ratio_from_bureau_outcomes(
    spark, source_of
):
    worst_dpd = {1: 30, 2: 29, 3: 0, 4: 0, 5: 90, 6: 0, 7: None}
    source = source_of(
        credit_applications=[
            application(user, user_id=user, state=350 if user < 5 else 200)
            for user in worst_dpd
        ],
        repayments=[instalment(user, user_id=user) for user in range(1, 5)],
        bureau_outcomes=[
            {"user_id": user, "worst_dpd": dpd}
            for user, dpd in [*worst_dpd.items(), (5, 3)]
        ],
    )
    result = jobs.reject_inference_check(spark, source)
    metrics = collect_rows(
        result,
        "population",
        "reported_users",
        "bad_rate_elsewhere",
        "implied_odds_factor",
    )
    assert metrics == [
        ("borrower", 4, 0.25, 1.0),
        ("refused", 2, 0.5, pytest.approx(3.0)),
    ]


def test_reject_inference_scores_every_real_applicant_once(spark, awkward_source):
    applicants_sql = """
        SELECT DISTINCT user_id FROM credit_applications
        WHERE credit_type <> 30 AND created_at IS NOT NULL AND user_id NOT BETWEEN 3000000 AND 5000000
    """
    scored = jobs.reject_inference_model(spark, awkward_source).where(
        col("probability").between(0, 1)
    )
    assert collect_rows(scored, "user_id") == to_sorted_tuples(
        query(awkward_source, applicants_sql)
    )
