"""Validate the portfolio loss distribution against a loan-level Monte Carlo simulation."""

from statistics import NormalDist

import numpy as np
import pytest

from duebook import jobs
from tests.rows import make_loan
from tests.support import collect_rows

# One of twenty current loans ended in a loss and the rest settled, so a current loan's loss probability is 5%.
SNAPSHOT_HISTORY = [
    *[make_loan(-n, snapshot_date="2018-01-31") for n in range(1, 21)],
    *[
        make_loan(
            -n, snapshot_date="2018-02-28", dpd=180, outstanding_cents=int(n == 1)
        )
        for n in range(1, 21)
    ],
]
PORTFOLIOS = {
    "varied": np.random.default_rng(0).lognormal(10, 1, 400).astype(int).tolist(),
    "concentrated": [10**9, 3 * 10**8, *[1_000] * 200],
}


@pytest.mark.parametrize(
    ("book", "correlation"), [("varied", 0.04), ("varied", 0.3), ("concentrated", 0.04)]
)
def test_value_at_risk_and_expected_shortfall_match_loan_level_simulation(
    spark, source_of, book, correlation
):
    balances = PORTFOLIOS[book]
    rng = np.random.default_rng(1)
    systematic_factor = np.sqrt(correlation) * rng.normal(size=100_000)
    default_threshold = (NormalDist().inv_cdf(0.05) - systematic_factor) / np.sqrt(
        1 - correlation
    )
    losses = np.sort(
        sum(
            cents * (rng.normal(size=len(systematic_factor)) < default_threshold)
            for cents in balances
        )
    )

    loans = [make_loan(n, outstanding_cents=cents) for n, cents in enumerate(balances)]
    source = source_of(loan_snapshots=SNAPSHOT_HISTORY + loans * 2)
    risk_df = jobs.portfolio_loss_distribution(spark, source, correlation=correlation)
    assert collect_rows(risk_df, "confidence_pct", "loans", "outstanding_cents") == [
        (confidence_pct, len(balances), sum(balances))
        for confidence_pct in (90, 95, 99)
    ]
    for confidence_pct, value_at_risk, expected_shortfall in collect_rows(
        risk_df, "confidence_pct", "var_cents", "shortfall_cents"
    ):
        wide_tail, narrow_tail = (
            losses[-round(len(losses) * (100 - confidence_pct) * scale / 100) :]
            for scale in (4 / 3, 2 / 3)
        )
        assert 0.99 * wide_tail[0] <= value_at_risk <= 1.01 * narrow_tail[0]
        assert (
            0.99 * wide_tail.mean() <= expected_shortfall <= 1.01 * narrow_tail.mean()
        )


def test_loss_probability_is_one_for_loss_tier_and_zero_for_tiers_without_losses(
    spark, source_of
):
    source = source_of(
        loan_snapshots=[
            make_loan(1, dpd=180, outstanding_cents=7),
            make_loan(2),
            make_loan(3, outstanding_cents=0),
        ]
    )
    assert collect_rows(
        jobs.portfolio_loss_distribution(spark, source, confidence_pcts=[50])
    ) == [(50, 2, 10_007, 7.0, 7.0)]


def test_empty_portfolio_has_zero_loss(spark, empty_source):
    assert collect_rows(jobs.portfolio_loss_distribution(spark, empty_source)) == [
        (pct, 0, 0, 0.0, 0.0) for pct in (90, 95, 99)
    ]
