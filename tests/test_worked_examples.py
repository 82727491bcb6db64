"""Test each job against hand-calculated results, using small synthetic datasets that cover its edge cases."""

import math
from datetime import date, datetime

import pytest

from duebook import codes, jobs
from tests.rows import (
    application,
    make_credit_check,
    customer,
    instalment,
    make_loan,
    make_order,
)
from tests.support import assert_same_rows, make_payload, collect_rows

day = date.fromisoformat
moment = datetime.fromisoformat


@pytest.fixture
def run(spark, source_of):
    return lambda job, **tables: job(spark, source_of(**tables))


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(collect_rows(result_df), expected_rows)


def make_outstanding_instalment(user_id, outstanding_cents, dpd=0):
    return instalment(
        user_id, user_id=user_id, outstanding_cents=outstanding_cents, dpd=dpd
    )


def make_manager_assignments(*pairs):
    return [
        {"user_id": user_id, "manager_id": manager_id} for user_id, manager_id in pairs
    ]


def test_velocity_window_includes_lower_bound_and_excludes_current_timestamp(run):
    timestamps = [
        "2018-01-01",
        "2018-01-02",
        "2018-01-02",
        "2018-01-02 00:00:00.000001",
        "2018-04-02",
        None,
    ]
    states = [200, None, 350, 349, 350, 200]
    applications = [
        application(n, created_at=ts, state=state)
        for n, (ts, state) in enumerate(zip(timestamps, states))
    ]
    assert_result_rows(
        run(jobs.application_velocity, credit_applications=applications).drop(
            "user_id", "created_at"
        ),
        (0, 0, 0, 0, 0, None),
        (1, 1, 1, 1, 1, moment("2018-01-01")),
        (2, 1, 1, 1, 1, moment("2018-01-01")),
        (3, 2, 3, 3, 1, moment("2018-01-02")),
        (4, 0, 0, 3, 1, moment("2018-01-02 00:00:00.000001")),
    )


def test_funnel_counts_calendar_days_to_first_loan_after_approval(run):
    applications = [
        application(1, state=200, created_at="2018-01-31"),
        application(2, created_at="2018-02-01 00:01"),
        application(3, user_id=2),
        application(4, user_id=3),
        application(5, user_id=4, state=200),
        application(6, user_id=5, credit_type=30),
    ]
    orders = [
        make_order(1, created_at="2018-02-01"),
        make_order(2, created_at="2018-02-08 23:59"),
        make_order(3, user_id=2, created_at="2018-01-09"),
        make_order(4, user_id=3, amount_cents=0),
        make_order(5, user_id=4),
    ]
    funnel_df = run(
        jobs.approval_to_first_loan,
        credit_applications=applications,
        loan_orders=orders,
    )
    assert_result_rows(funnel_df, (day("2018-01-01"), 4, 3, 2, 1, 2, 7.5))


def test_worklists_use_highest_employed_manager_id_or_fall_back_to_pool(run):
    worklists_df = run(
        jobs.collection_worklists,
        repayments=[
            make_outstanding_instalment(1, 100, 5),
            make_outstanding_instalment(1, 50),
            make_outstanding_instalment(2, 150, 5),
            make_outstanding_instalment(3, 9, 6),
            make_outstanding_instalment(4, 7, 1),
            make_outstanding_instalment(5, 0, 9),
        ],
        user_managers=make_manager_assignments(
            (1, 7), (1, 8), (1, 9), (2, 8), (3, 8), (4, 9)
        ),
        managers=[
            {"manager_id": n, "employed": employed}
            for n, employed in [(7, 1), (8, 0), (8, 1), (9, 0)]
        ],
    )
    assert_result_rows(
        worklists_df,
        (1, 8, 2, 5, 150, 100),
        (2, 8, 3, 5, 150, 150),
        (3, 8, 1, 6, 9, 9),
        (4, 0, 1, 1, 7, 7),
    )


def test_utilisation_bands_have_inclusive_upper_bounds(run):
    credit_lines = [
        (5, 0),
        (None, 100),
        (30, 100),
        (31, 100),
        (70, 100),
        (100, 100),
        (101, 100),
    ]
    users = [
        customer(n, used_credit_cents=used, credit_limit_cents=limit)
        for n, (used, limit) in enumerate(credit_lines)
    ]
    assert_result_rows(
        run(
            jobs.credit_utilisation_risk,
            users=users * 2,
            repayments=[
                make_outstanding_instalment(3, 1, 30),
                make_outstanding_instalment(4, 1, 29),
            ],
        ),
        ("high", 1, 100, 100, 0, 0.0),
        ("low", 1, 30, 100, 0, 0.0),
        ("medium", 2, 101, 200, 1, 0.5),
        ("no_limit", 1, 5, 0, 0, 0.0),
        ("over_limit", 1, 101, 100, 0, 0.0),
        ("unused", 1, 0, 100, 0, 0.0),
    )


LATE_INSTALMENTS = [
    instalment(1, due_on="2018-07-01", settled_dpd=2),
    instalment(2, due_on="2018-07-03", settled_dpd=1),
    instalment(1, due_on="2018-07-05", dpd=90),
]


def test_overdue_spells_merge_when_adjacent_and_split_on_one_day_gap(run):
    assert_result_rows(
        run(jobs.customer_overdue_spells, repayments=LATE_INSTALMENTS * 2),
        (1, 1, day("2018-07-02"), day("2018-07-04"), 3, 2, None),
        (1, 2, day("2018-07-06"), day("2018-08-01"), 27, 1, 1),
    )


def test_daily_history_counts_entries_and_exits_using_day_before_start_as_baseline(run):
    history_df = run(
        jobs.daily_overdue_history,
        repayments=[
            *LATE_INSTALMENTS,
            instalment(3, user_id=2, due_on="2017-05-30", dpd=2),
        ],
    )
    assert history_df.count() == 427
    assert_result_rows(
        history_df.filter(
            "entered_users + left_users > 0 OR calendar_date IN ('2017-06-01', '2018-08-01')"
        ),
        (day("2017-06-01"), 1, 0, 0),
        (day("2017-06-02"), 0, 0, 1),
        (day("2018-07-02"), 1, 1, 0),
        (day("2018-07-05"), 0, 0, 1),
        (day("2018-07-06"), 1, 1, 0),
        (day("2018-08-01"), 1, 0, 0),
    )


def test_orders_while_overdue_excludes_due_date_and_includes_last_overdue_day(run):
    orders = [make_order(n, created_at=f"2018-07-0{n} 12:00") for n in (1, 3, 5, 9)]
    late_instalments = [
        *LATE_INSTALMENTS,
        *LATE_INSTALMENTS,
        instalment(4, due_on="2018-07-07", dpd=3),
    ]
    flagged_df = run(
        jobs.orders_while_overdue, loan_orders=orders, repayments=late_instalments
    )
    assert_result_rows(
        flagged_df, (3, 1, day("2018-07-03"), 1, 2), (9, 1, day("2018-07-09"), 2, 4)
    )


def test_decision_features_keep_first_token_and_parse_only_short_integers(run):
    payload = make_payload(
        a=1.5, b='"7"', c=-99, d="null", e=1234567890, f="07"
    ) + make_payload(a=2)
    features_df = run(
        jobs.decision_features,
        decision_log=[{**make_credit_check(1, None, 0), "payload": payload}] * 2,
    )
    assert_result_rows(
        features_df.select("feature", "token", "int_value"),
        ("a", "1", 1),
        ("c", "-99", -99),
        ("d", "null", None),
        ("e", "1234567890", None),
        ("f", "07", 7),
    )


def test_concentration_rounds_ranks_up_to_whole_percentiles(run):
    balances = [(1, 300), (1, 300), (2, 200), (3, 200), (4, 0), (None, 900)]
    loans = [
        make_loan(1, user_id=user_id, outstanding_cents=cents)
        for user_id, cents in balances
    ]
    curve_df = run(jobs.exposure_concentration, loan_snapshots=loans)
    assert_result_rows(
        curve_df,
        (34, 1, 600, 600, 0.6),
        (67, 1, 200, 200, 0.8),
        (100, 1, 200, 200, 1.0),
    )


def make_scored_borrowers(*borrowers):
    """Build the decision log and repayments from (bureau score, is_bad) pairs.

    Each borrower gets a seasoned instalment, a first credit check with the given score and a later
    check with a placeholder score.
    """
    decisions = [
        {
            **make_credit_check(2 * user_id + check_index, user_id, 0),
            "decided_at": f"2018-05-0{1 + check_index}",
            "payload": make_payload(bureau_score=check_score),
        }
        for user_id, (score, _) in enumerate(borrowers)
        for check_index, check_score in enumerate([score, 1])
    ]
    instalments = [
        instalment(n, user_id=n, due_on="2018-07-02", settled_dpd=29 + is_bad)
        for n, (_, is_bad) in enumerate(borrowers)
    ]
    return {"decision_log": decisions, "repayments": instalments}


def test_tied_values_count_half_towards_the_auc(run):
    tables = make_scored_borrowers(
        (500, 1), (600, 1), (600, 0), (700, 0), (700, 0), ("null", 1)
    )
    features_df = run(jobs.feature_discrimination, **tables).filter(
        "feature IN ('bureau_score', 'phone_months')"
    )
    assert_result_rows(
        features_df,
        ("bureau_score", 3, 2, 0.5 / 6, 2 / 3),
        ("phone_months", 0, 0, None, None),
    )


def test_information_value_bins_ties_together_and_missing_values_separately(run):
    tables = make_scored_borrowers((500, 1), (500, 0), (700, 0), (700, 0), ("null", 1))
    bins_df = (
        run(jobs.feature_information_value, **tables)
        .filter("feature = 'bureau_score'")
        .drop("feature")
    )
    good_shares = (0.5 / 4.5, 1.5 / 4.5, 2.5 / 4.5)
    bad_shares = (1.5 / 3.5, 1.5 / 3.5, 0.5 / 3.5)
    expected_iv = sum(
        (good - bad) * math.log(good / bad)
        for good, bad in zip(good_shares, bad_shares)
    )
    missing_woe, tied_woe, high_woe = map(math.log, (7 / 27, 7 / 9, 35 / 9))
    assert_result_rows(
        bins_df,
        (0, 0, 1, missing_woe, expected_iv),
        (1, 1, 1, tied_woe, expected_iv),
        (3, 2, 0, high_woe, expected_iv),
    )


def test_first_payment_matures_when_days_since_due_date_reach_tier(run):
    instalments = [
        instalment(1, instalment_no=1, due_on="2018-07-02", settled_dpd=7),
        instalment(1, instalment_no=2, due_on="2018-07-02", dpd=99),
        instalment(2, instalment_no=1, due_on="2018-07-25", dpd=6),
        instalment(3, instalment_no=1, due_on="2018-07-26"),
        instalment(4, instalment_no=1, due_on="2018-08-01"),
    ]
    assert_result_rows(
        run(
            jobs.first_payment_default,
            repayments=instalments,
            loan_orders=[make_order(1), make_order(2)],
        ).drop("due_month"),
        (None, 1, 1, 0, 0.0),
        (202013, 1, 2, 2, 1.0),
        (202013, 7, 2, 1, 0.5),
        (202013, 30, 1, 0, 0.0),
    )


def test_recovery_deduplicates_instalments_and_interpolates_median(run):
    settled_instalments = [
        instalment(n, due_on="2018-07-31", settled_dpd=dpd)
        for n, dpd in enumerate([0, 1, 7, 30, 31])
    ]
    overdue_instalments = [
        instalment(8, due_on="2018-07-01", dpd=31),
        instalment(9, due_on="2018-08-01", dpd=1),
    ]
    recovery_df = run(
        jobs.instalment_recovery,
        repayments=[
            *settled_instalments,
            *settled_instalments,
            *overdue_instalments,
            instalment(7, due_on="2018-06-01"),
        ],
    )
    assert_result_rows(
        recovery_df,
        (day("2018-06-01"), 1, 0, 0, 0, 0, 0, None, None),
        (day("2018-07-01"), 6, 5, 1, 1, 2, 3, 0.8, 18.5),
    )


def test_reconciliation_reports_first_finding_and_uses_null_safe_equality(run):
    findings_df = run(
        jobs.loan_balance_reconciliation,
        loan_orders=[
            make_order(1, state=200),
            *[make_order(n, amount_cents=10_000) for n in range(2, 7)],
        ],
        repayments=[
            *map(instalment, (1, 3, 4, 4, 5)),
            instalment(6, outstanding_cents=None),
        ],
        loan_snapshots=[
            make_loan(3, snapshot_date="2018-07-31"),
            *[make_loan(n, outstanding_cents=None) for n in (4, 5, 6)],
        ],
    )
    assert_result_rows(
        findings_df,
        (1, "no_order", None, 10_000, 100, None),
        (2, "no_plan", 10_000, None, None, None),
        (3, "no_snapshot", 10_000, 10_000, 100, None),
        (4, "principal_differs", 10_000, 20_000, 200, None),
        (5, "outstanding_differs", 10_000, 10_000, 100, None),
    )


def test_status_history_spans_missing_days_and_starts_new_period_when_status_recurs(
    run,
):
    snapshots = [
        ("07-25", 7, 5),
        ("07-28", 29, 5),
        ("07-29", 0, 5),
        ("07-29", 30, 0),
        ("07-30", 8, 5),
        ("07-31", 9, 0),
    ]
    loans = [
        make_loan(
            1, snapshot_date=f"2018-{month_day}", dpd=dpd, outstanding_cents=cents
        )
        for month_day, dpd, cents in snapshots
    ]
    assert_result_rows(
        run(jobs.loan_status_history, loan_snapshots=loans),
        (1, day("2018-07-25"), day("2018-07-29"), 7, 2, 29),
        (1, day("2018-07-29"), day("2018-07-30"), 30, 1, 30),
        (1, day("2018-07-30"), day("2018-07-31"), 7, 1, 8),
        (1, day("2018-07-31"), None, -1, 1, 9),
    )


def test_assignment_conflicts_ignore_unassigned_and_list_ids_in_numeric_order(run):
    assert_result_rows(
        run(
            jobs.manager_assignment_conflicts,
            users=make_manager_assignments(
                (1, 10), (1, 9), (2, 7), (3, 0), (4, 7), (5, 7), (5, 7), (6, None)
            ),
            user_managers=make_manager_assignments(
                (1, 9), (2, -1), (3, 8), (4, 8), (5, 7), (5, 0)
            ),
        ),
        (1, "several", "9,10", "9"),
        (2, "profile_only", "7", ""),
        (3, "sales_only", "", "8"),
        (4, "different", "7", "8"),
    )


def test_manager_ranking_breaks_rate_ties_by_portfolio_size(run):
    assert_result_rows(
        run(
            jobs.manager_risk_ranking,
            repayments=[
                make_outstanding_instalment(1, 100, 30),
                make_outstanding_instalment(2, 100, 29),
                make_outstanding_instalment(3, 200),
                make_outstanding_instalment(4, 0, 99),
            ],
            user_managers=make_manager_assignments(
                (1, 7), (1, 7), (2, 7), (2, 8), (3, 9), (4, 9), (1, 5), (1, 0)
            ),
            managers=[
                {"manager_id": n, "manager_district": district}
                for n, district in zip([7, 7, 8, 9], "Zaaa")
            ],
        ),
        (5, None, 1, 100, 100, 1.0, 1.0, 1),
        (7, "a", 2, 200, 100, 0.5, 0.2, 1),
        (8, "a", 1, 100, 0, 0.0, 0.2, 3),
        (9, "a", 1, 200, 0, 0.0, 0.2, 2),
    )


def test_scorecard_reports_join_fanout_from_multiple_profiles_and_approvals(run):
    scorecard_df = run(
        jobs.manager_scorecard_counted_once,
        users=[customer(1), customer(1), customer(2), customer(3)],
        credit_applications=[*map(application, range(3)), application(4, user_id=2)],
        repayments=[
            make_outstanding_instalment(1, 100, 30),
            make_outstanding_instalment(3, 900),
        ],
    )
    assert_result_rows(scorecard_df, (7, 2, 1, 1, 10_000, 100, 100, 600))


def test_tenure_bands_change_at_0_90_and_365_days(run):
    auth_dates = [
        "2016-12-31",
        "2017-01-01",
        "2017-03-31",
        "2017-04-01",
        "2017-12-31",
        "2018-01-01",
        None,
    ]
    assert_result_rows(
        run(
            jobs.manager_tenure_risk,
            users=[
                customer(n, auth_on=auth_date) for n, auth_date in enumerate(auth_dates)
            ],
            managers=[{"manager_id": 7, "employed": 1, "hired_on": "2017-01-01"}] * 2
            + [{"manager_id": 7}],
            repayments=[
                make_outstanding_instalment(1, 100, 30),
                make_outstanding_instalment(2, 50),
            ],
        ),
        (None, "unknown", 1, 6, 1, 150, 100, 1 / 6),
        (1, "0-89", 1, 2, 1, 150, 100, 0.5),
        (1, "365+", 1, 1, 0, 0, 0, 0.0),
        (1, "90-364", 1, 2, 0, 0, 0, 0.0),
        (1, "inherited", 1, 1, 0, 0, 0, 0.0),
    )


def test_order_matches_latest_signal_at_or_before_order_time(run):
    signals = [
        (1, 4, "12:00"),
        (2, 3, "12:00"),
        (3, -1, "12:00"),
        (4, 9, "12:00:00.000001"),
    ]
    decisions = [
        {**make_credit_check(n, 1, hits), "decided_at": f"2018-05-01 {decision_time}"}
        for n, hits, decision_time in signals
    ]
    orders = [
        make_order(1, created_at="2018-05-01 11:59"),
        make_order(2, created_at="2018-05-01 12:00"),
        make_order(3),
    ]
    order_signals_df = run(
        jobs.order_latest_signal,
        loan_orders=[*orders, *orders, make_order(4, user_id=None)],
        decision_log=decisions,
    )
    assert_result_rows(
        order_signals_df.select("order_id", "decision_id", "hits_12m"),
        (1, None, None),
        (2, 2, 3),
        (3, 4, 9),
        (4, None, None),
    )


def test_rollup_depth_distinguishes_null_names_from_subtotals(run):
    users = [
        customer(1, business="A", district="x"),
        customer(1, business="A"),
        customer(2),
    ]
    rollup_df = run(
        jobs.org_risk_rollup,
        users=users,
        repayments=[make_outstanding_instalment(1, 100, 30)],
    )
    assert_result_rows(
        rollup_df.filter("depth <= 2").select(
            "depth", "business", "district", "users", "active_users", "dpd30_cents"
        ),
        (0, None, None, 2, 1, 100),
        (1, None, None, 1, 0, 0),
        (1, "A", None, 1, 1, 100),
        (2, None, None, 1, 0, 0),
        (2, "A", None, 1, 1, 100),
        (2, "A", "x", 1, 1, 100),
    )


def test_weekly_changes_assign_first_matching_movement_to_each_overdue_customer(run):
    snapshots_by_date = {
        "2018-07-25": [(1, 3, 9), (2, 3, 9), (4, 3, 9), (5, 3, 9), (6, 0, 9)]
    }
    snapshots_by_date["2018-08-01"] = [
        (2, None, None),
        (3, 1, 9),
        (4, 10, 8),
        (5, 10, 9),
        (6, 0, 1),
    ]
    loans = [
        make_loan(
            1,
            user_id=user_id,
            snapshot_date=snapshot_date,
            dpd=dpd,
            outstanding_cents=cents,
        )
        for snapshot_date, rows in snapshots_by_date.items()
        for user_id, dpd, cents in rows
    ]
    assert_result_rows(
        run(jobs.overdue_weekly_changes, loan_snapshots=loans),
        (1, "vanished", 3, 9, None, None),
        (2, "cured", 3, 9, 0, 0),
        (3, "new", None, None, 1, 9),
        (4, "paying", 3, 9, 10, 8),
        (5, "stuck", 3, 9, 10, 9),
    )


def test_portfolio_history_classifies_total_customer_balance_by_max_dpd(run):
    june = {"snapshot_date": "2018-06-30"}
    loans = [
        make_loan(1, dpd=30, **june),
        make_loan(2, **june),
        make_loan(3, user_id=2, dpd=1, **june),
        make_loan(1, outstanding_cents=0),
    ]
    assert_result_rows(
        run(
            jobs.portfolio_history,
            loan_snapshots=[*loans, make_loan(4, user_id=codes.TEST_ACCOUNTS[1])],
        ),
        (day("2018-06-30"), 2, 2, 2, 1, 1, 30_000, 30_000, 20_000, 20_000, 2 / 3, None),
        (day("2018-08-01"), 1, 0, 0, 0, 0, 0, 0, 0, 0, None, -30_000),
    )


def test_runoff_starts_on_as_of_date_and_never_marks_null_user_at_risk(run):
    instalments = [
        instalment(1, due_on="2018-07-01", dpd=31),
        *[instalment(1, due_on="2018-08-01")] * 2,
        instalment(1, due_on="2018-08-31"),
        instalment(2, user_id=None, due_on="2018-10-01", dpd=40, outstanding_cents=7),
    ]
    schedule_df = run(jobs.principal_runoff, repayments=instalments)
    assert_result_rows(
        schedule_df,
        (day("2018-08-01"), 1, 200, 200, 7),
        (day("2018-10-01"), 1, 7, 0, 0),
    )


def test_duplicates_inflate_region_amounts_but_not_order_counts(run):
    regions_df = run(
        jobs.product_delinquency_by_org,
        loan_orders=[
            make_order(1),
            make_order(1),
            make_order(2),
            make_order(3, user_id=2),
        ],
        repayments=[instalment(1, dpd=7), instalment(1, user_id=9), instalment(3)],
        user_orgs=[{"org_user_id": 1, "business": "A"}] * 3,
    )
    assert_result_rows(
        regions_df,
        (
            day("2018-07-10"),
            "A",
            None,
            None,
            1,
            1,
            1,
            1,
            0,
            1200.0,
            12.0,
            6.0,
            6.0,
            None,
        ),
    )


PLANNED_INSTALMENTS = [
    instalment(1, created_at="2017-06-30 23:59:59", dpd=99),
    instalment(
        1,
        created_at="2017-07-01",
        due_on="2017-08-01",
        settled_dpd=4,
        outstanding_cents=-50,
    ),
    *[instalment(2, created_at="2017-12-09", due_on="2018-01-09", dpd=3)] * 2,
    {"order_id": 2, "created_at": "2018-01-01"},
    instalment(3, created_at=None),
]


def test_customer_totals_include_duplicates_and_null_user_id(run):
    assert_result_rows(
        run(jobs.repayments_by_user, repayments=PLANNED_INSTALMENTS),
        (None, 1, None, None, None, moment("2018-01-01"), None, None),
        (1, 2, 3, 4, day("2017-08-01"), moment("2017-07-01"), 300.0, 1.5),
    )


def test_order_totals_are_grouped_by_customer_and_order(run):
    assert_result_rows(
        run(jobs.repayments_by_order, repayments=PLANNED_INSTALMENTS),
        (None, 2, 1, None, None, None, moment("2018-01-01"), None, None),
        (1, 2, 2, 3, None, day("2018-01-09"), moment("2017-12-09"), 200.0, 2.0),
    )


def test_cohorts_count_calendar_months_across_year_boundary(run):
    order_specs = [
        (1, 1, "2017-12-31"),
        (2, 1, "2018-01-01"),
        (3, 1, "2018-01-31"),
        (4, 2, "2017-12-01"),
    ]
    orders = [
        make_order(n, user_id=user_id, created_at=created_at)
        for n, user_id, created_at in order_specs
    ]
    cohorts_df = run(jobs.repeat_borrowing_cohorts, loan_orders=orders * 2)
    assert_result_rows(
        cohorts_df,
        (day("2017-12-01"), 0, 2, 2, 2, 200, 1.0),
        (day("2017-12-01"), 1, 2, 1, 2, 200, 0.5),
    )


def make_month_end_snapshots(*rows):
    return [
        make_loan(
            n, snapshot_date=f"2018-{month_day}", outstanding_cents=cents, dpd=dpd
        )
        for n, month_day, cents, dpd in rows
    ]


def test_roll_rates_skip_month_when_next_month_is_missing(run):
    january_rows = [
        (1, "01-31", 100, 0),
        (2, "01-31", 300, 0),
        (3, "01-31", 50, 7),
        (4, "01-31", 0, 0),
    ]
    later_rows = [
        (1, "02-28", 100, 1),
        (3, "02-28", 0, 35),
        (2, "02-27", 300, 0),
        (1, "04-30", 100, 60),
    ]
    assert_result_rows(
        run(
            jobs.roll_rate_matrix,
            loan_snapshots=make_month_end_snapshots(*january_rows, *later_rows),
        ),
        (day("2018-01-31"), 0, -2, 1, 300, 0.5, 0.75),
        (day("2018-01-31"), 0, 1, 1, 100, 0.5, 0.25),
        (day("2018-01-31"), 7, -1, 1, 50, 1.0, 1.0),
    )


def test_rollforward_handles_missing_month_and_reappearing_loan(run):
    first_loan_rows = [
        (1, "01-31", 9_000, 0),
        (1, "01-31", 8_000, 0),
        (1, "04-30", 7_000, 0),
        (1, "04-29", 1, 0),
    ]
    second_loan_rows = [
        (2, "01-31", 10_000, 0),
        (2, "02-28", 4_000, 0),
        (2, "04-30", -5, 0),
    ]
    null_principal_loan = make_loan(
        3, snapshot_date="2018-02-28", principal_cents=None, outstanding_cents=60
    )
    assert_result_rows(
        run(
            jobs.loan_book_rollforward,
            loan_snapshots=[
                *make_month_end_snapshots(*first_loan_rows, *second_loan_rows),
                null_principal_loan,
            ],
        ),
        (day("2018-01-31"), 0, 2, 20_000, 1_000, 0, 0, 19_000),
        (day("2018-02-28"), 19_000, 1, 60, 6_000, 9_000, 0, 4_060),
        (day("2018-04-30"), 4_060, 0, 0, 4_005, 60, 7_000, 6_995),
    )


def test_customer_is_counted_once_per_segment(run):
    user_types = [(1, 220), (1, 230), (1, 0), (2, 220), (3, 240), (4, 999)]
    users = [
        customer(user_id, user_type=user_type) for user_id, user_type in user_types
    ]
    segments_df = run(
        jobs.segment_delinquency,
        users=users,
        repayments=[
            make_outstanding_instalment(1, 100, 7),
            make_outstanding_instalment(1, 50),
            make_outstanding_instalment(2, 450),
        ],
    )
    assert_result_rows(
        segments_df.filter("tier IN (7, 30)"),
        ("student", 7, 1, 1, 150, 1, 150, 1.0, 1.0),
        ("student", 30, 1, 1, 150, 0, 0, 0.0, 0.0),
        ("vocational", 7, 1, 0, 0, 0, 0, None, None),
        ("vocational", 30, 1, 0, 0, 0, 0, None, None),
        ("worker", 7, 2, 2, 600, 1, 150, 0.5, 0.25),
        ("worker", 30, 2, 2, 600, 0, 0, 0.0, 0.0),
    )


def test_key_audit_distinguishes_duplicates_from_conflicts_by_exact_comparison(run):
    manager_names = [
        (1, "José"),
        (1, "José"),
        (2, None),
        (2, None),
        (2, None),
        (3, ""),
        (3, None),
        (4, "a"),
    ]
    audit_df = run(
        jobs.source_key_audit,
        managers=[{"manager_id": n, "manager_name": name} for n, name in manager_names],
        repayments=[instalment(1), instalment(1), instalment(1, instalment_no=1)],
    )
    assert_result_rows(
        audit_df.filter("table_name IN ('managers', 'repayments', 'users')"),
        ("managers", 8, 0, 4, 3, 2, 3),
        ("repayments", 3, 2, 1, 0, 0, 1),
        ("users", 0, 0, 0, 0, 0, 0),
    )


def test_link_audit_counts_join_output_rows(run):
    users = make_manager_assignments((1, 7), (1, 7), (2, 8), (3, 0), (4, None))
    audit_df = run(
        jobs.source_link_audit,
        users=users,
        managers=[{"manager_id": n} for n in (7, 7, 7, 8, 9)],
    )
    assert_result_rows(
        audit_df.filter("parent_table = 'managers'"),
        ("user_managers", "managers", 0, 0, 0, 0, 0),
        ("users", "managers", 5, 1, 1, 2, 7),
    )


def test_censored_loan_stays_at_risk_until_last_seasoned_instalment(run):
    instalment_specs = [
        (1, 1, 30),
        (1, 2, 0),
        (2, 1, 29),
        (3, 1, 0),
        (3, 3, 45),
        (4, 3, 0),
    ]
    instalments = [
        instalment(n, instalment_no=instalment_no, settled_dpd=dpd, due_on="2018-07-02")
        for n, instalment_no, dpd in instalment_specs
    ]
    unseasoned_instalment = instalment(2, instalment_no=2, dpd=30, due_on="2018-07-03")
    survival_df = run(
        jobs.time_to_default, repayments=[*instalments, unseasoned_instalment]
    )
    assert_result_rows(survival_df, (None, 1, 4, 1, 1, 0.75), (None, 3, 2, 1, 1, 0.375))
