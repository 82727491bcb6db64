"""Test estimates, samples and projections against exact results."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from duebook import jobs
from duebook.plans.portfolio.migration import solve_loss_probabilities
from duebook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, query, to_sorted_tuples, collect_rows

LOAN_DAYS_SQL = """
    SELECT order_id, snapshot_date, coalesce(max(outstanding_cents), 0) AS owed,
           CASE WHEN owed <= 0 THEN -1 WHEN max(dpd) >= 180 THEN 180 WHEN max(dpd) >= 30 THEN 30
                WHEN max(dpd) >= 7 THEN 7 WHEN max(dpd) >= 1 THEN 1 ELSE 0 END AS tier
    FROM loan_snapshots GROUP BY order_id, snapshot_date
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def get_open_loans_by_tier(source):
    loans_by_tier = defaultdict(dict)
    for order_id, snapshot_date, balance, tier in to_sorted_tuples(
        query(source, LOAN_DAYS_SQL)
    ):
        if snapshot_date == date(2018, 8, 1) and tier >= 0:
            loans_by_tier[tier][order_id] = balance
    return loans_by_tier


def test_borrower_estimates_are_within_five_percent(spark, source):
    exact_sql = """
        SELECT snapshot_date, count(*), count(DISTINCT user_id) FILTER (outstanding_cents > 0),
               count(DISTINCT user_id) FILTER (dpd >= 1), count(DISTINCT user_id) FILTER (dpd >= 7),
               count(DISTINCT user_id) FILTER (dpd >= 30),
               (SELECT count(DISTINCT user_id) FROM loan_snapshots WHERE dpd >= 30 AND snapshot_date <= s.snapshot_date)
        FROM loan_snapshots s GROUP BY snapshot_date
    """
    estimates = collect_rows(jobs.approx_active_borrowers(spark, source))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(query(source, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_balance_quantile_rank_error_is_within_half_percent(spark, source):
    balances_sql = """
        SELECT snapshot_date, if(order_type IS NULL, 'unknown', if(order_type = 250, 'special', 'standard')),
               list(outstanding_cents)
        FROM loan_snapshots WHERE outstanding_cents > 0 GROUP BY ALL
    """
    estimates = collect_rows(jobs.approx_balance_quantiles(spark, source))
    for estimate, (snapshot_date, loan_type, balances) in zip(
        estimates, to_sorted_tuples(query(source, balances_sql)), strict=True
    ):
        balances, count = np.array(balances), len(balances)
        assert estimate[:4] == (snapshot_date, loan_type, count, balances.max())
        for probability, quantile in zip((0.5, 0.9, 0.99), estimate[4:], strict=True):
            assert quantile in balances
            assert (balances < quantile).sum() <= (probability + 0.005) * count + 1
            assert (balances <= quantile).sum() >= (probability - 0.005) * count - 1


def test_frequent_devices_match_exact_heavy_hitters(spark, source):
    exact_sql = """
        SELECT regexp_extract(payload, '"device_key","value":"([0-9a-f]+)"', 1) AS device, count(*) AS n,
               (sum(n) OVER ())::BIGINT AS total
        FROM decision_log WHERE device <> '' GROUP BY device QUALIFY 500 * n >= total
    """
    assert collect_rows(
        jobs.approx_frequent_devices(spark, source)
    ) == to_sorted_tuples(query(source, exact_sql))


def test_sample_is_stratified_by_tier_and_weights_sum_to_population(spark, source):
    loans_by_tier = get_open_loans_by_tier(source)
    sample = jobs.loan_review_sample(spark, source).collect()
    assert len({loan.order_id for loan in sample}) == len(sample)
    assert Counter(loan.tier for loan in sample) == {
        tier: min(len(loans), 100) for tier, loans in loans_by_tier.items()
    }
    for tier, loans in loans_by_tier.items():
        tier_sample = [loan for loan in sample if loan.tier == tier]
        assert all(
            (loans[loan.order_id], len(loans))
            == (loan.outstanding_cents, loan.tier_loans)
            for loan in tier_sample
        )
        assert sum(loan.weight for loan in tier_sample) == pytest.approx(len(loans))
        if len(loans) >= 200:
            assert (
                25
                <= sum(loan.order_id < np.median(list(loans)) for loan in tier_sample)
                <= 75
            )


def test_sample_depends_on_seed_not_row_order_or_duplicates(spark, sample_source):
    snapshots_df = Warehouse(spark, sample_source)["loan_snapshots"]
    shuffled_source = {
        "loan_snapshots": snapshots_df.union(snapshots_df).repartition(5)
    }
    sample = collect_rows(
        jobs.loan_review_sample(spark, sample_source, size=10, seed=4)
    )
    assert len(sample) == 50
    assert (
        collect_rows(jobs.loan_review_sample(spark, shuffled_source, size=10, seed=4))
        == sample
    )
    assert (
        collect_rows(jobs.loan_review_sample(spark, sample_source, size=10, seed=5))
        != sample
    )


def test_projected_losses_match_markov_chain_limit(spark, source):
    transitions_sql = f"""
        WITH days AS ({LOAN_DAYS_SQL})
        SELECT a.tier, b.tier, count(*) / sum(count(*)) OVER (PARTITION BY a.tier)
        FROM days a JOIN days b ON a.order_id = b.order_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
        WHERE a.snapshot_date = last_day(a.snapshot_date) AND a.tier NOT IN (-1, 180) GROUP BY a.tier, b.tier
    """
    tiers = [-1, 0, 1, 7, 30, 180]
    transition_matrix = np.zeros((6, 6))
    for from_tier, to_tier, probability in to_sorted_tuples(
        query(source, transitions_sql)
    ):
        transition_matrix[tiers.index(from_tier), tiers.index(to_tier)] = probability
    transition_matrix += np.diag(transition_matrix.sum(axis=1) == 0)
    loss_probabilities = dict(
        zip(tiers, np.linalg.matrix_power(transition_matrix, 100_000)[:, -1].tolist())
    )
    loans_by_tier = get_open_loans_by_tier(source)
    balance_by_tier = {tier: sum(loans_by_tier[tier].values()) for tier in tiers[1:]}
    expected = [
        (
            tier,
            loss_probabilities[tier],
            len(loans_by_tier[tier]),
            cents,
            cents * loss_probabilities[tier],
        )
        for tier, cents in balance_by_tier.items()
    ]
    assert_same_rows(
        collect_rows(jobs.lifetime_loss_projection(spark, source)), expected
    )


def test_tiers_in_closed_cycle_never_reach_loss():
    transitions = {
        (0, 1): 5,
        (1, 0): 5,
        (7, 0): 1,
        (7, 7): 2,
        (7, 30): 1,
        (30, 180): 1,
        (30, -1): 1,
    }
    absorbing_tier_exits = {(180, 0): 9, (-1, 180): 9}
    assert solve_loss_probabilities(
        transitions | absorbing_tier_exits
    ) == pytest.approx({180: 1, 30: 0.5, 7: 0.25})
