"""Tests for the recurring reports: hand-computed results, options, sort order and cross-report consistency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from duebook import jobs
from tests.rows import (
    application,
    make_credit_check,
    customer,
    instalment,
    make_loan,
    make_order,
)
from tests.support import collect_single_row, collect_rows

CREDIT_LIMIT_ROWS = [{"user_id": 1, "base_auth_at": "2017-01-01"}]
USER_ORG_ROWS = [{"org_user_id": 1, "district": "North"}]


def test_max_product_code_and_earliest_time_can_come_from_different_applications(
    spark, source_of
):
    applications = [
        application(1),
        application(2, product_code=4046, created_at="2018-03-01"),
    ]
    row = collect_single_row(
        jobs.approved_cohort(
            spark,
            source_of(
                credit_applications=applications, credit_limits=CREDIT_LIMIT_ROWS
            ),
        )
    )
    assert (row["product_code"], row["applied_at"]) == (4046, datetime(2018, 1, 1))


def test_portfolio_maturity_filter_applies_to_counts_but_not_amounts(spark, source_of):
    loans = [make_loan(1, dpd=30, next_due_on="2018-07-20")]
    source = source_of(
        credit_applications=[application(1, state=400)],
        credit_limits=CREDIT_LIMIT_ROWS,
        loan_snapshots=loans,
    )
    row = collect_single_row(jobs.portfolio_summary(spark, source))
    assert [row[f"dpd{tier}_users"] for tier in (1, 7, 30)] == [1, 0, 0]
    assert [row[f"dpd{tier}_amount"] for tier in (1, 7, 30)] == [100, 100, 100]


def test_null_order_type_is_neither_standard_nor_special(spark, source_of):
    loans = [
        make_loan(n, order_type=order_type, principal_cents=100)
        for n, order_type in enumerate([100, 250, None])
    ]
    row = collect_single_row(
        jobs.snapshot_exposure(spark, source_of(loan_snapshots=loans))
    )
    assert (row["principal"], row["principal_standard"], row["principal_special"]) == (
        3,
        1,
        1,
    )


def test_cutoff_and_run_time_are_independent(spark, source_of):
    loans = [
        make_loan(1),
        make_loan(1, snapshot_date="2018-06-30", outstanding_cents=700),
    ]
    source = source_of(
        credit_applications=[application(1)],
        credit_limits=CREDIT_LIMIT_ROWS * 2,
        loan_snapshots=loans,
    )
    june = collect_single_row(
        jobs.portfolio_summary(spark, source, run_time=datetime(2018, 6, 30, 8))
    )
    assert (june["modified_at"], june["approved_users"], june["outstanding"]) == (
        datetime(2018, 6, 30, 8),
        1,
        14,
    )
    pre_loan_summary = collect_single_row(
        jobs.portfolio_summary(spark, source, cutoff=date(2018, 1, 15))
    )
    assert [
        pre_loan_summary[name]
        for name in ("approved_users", "transacting_users", "principal")
    ] == [1, 0, None]


def test_daily_funnel_counts_applications_and_by_person_variant_counts_users(
    spark, source_of
):
    applications = [
        application(1, product_code=4010, created_at="2018-07-26 09:00", state=400),
        application(2, product_code=4010, created_at="2018-07-26 15:00", state=200),
        application(3, product_code=4010, created_at="2018-07-26 15:00", user_id=2),
    ]
    source = source_of(credit_applications=applications, loan_snapshots=[make_loan(1)])
    assert collect_rows(
        jobs.daily_funnel(spark, source), "applications", "approvals", "principal"
    ) == [(2, 0, 200)]
    assert collect_rows(
        jobs.daily_funnel_outcomes(spark, source), "distinct_outcomes"
    ) == [(1,)]
    user_funnel = jobs.daily_funnel_by_person(spark, source)
    assert collect_rows(
        user_funnel, "applicants", "approved_users", "borrowers", "principal"
    ) == [(2, 2, 1, 100)]


def test_funnel_excludes_run_date_and_recent_approvals_include_it(spark, source_of):
    days = ["2019-03-02", "2019-03-03", "2019-03-09", "2019-03-10", "2019-03-11"]
    source = source_of(
        credit_applications=[
            application(n, product_code=4010, created_at=day)
            for n, day in enumerate(days)
        ],
        loan_snapshots=[make_loan(1, snapshot_date="2019-03-10")],
        users=[customer(1, auth_on=day) for day in days],
        user_managers=[{"user_id": 1, "manager_id": 7}],
    )
    run_date = date(2019, 3, 10)
    assert [
        row.apply_date.day
        for row in jobs.daily_funnel(spark, source, run_date=run_date).collect()
    ] == [3, 9]
    recent_approvals = jobs.manager_recent_approvals(
        spark, source, manager_id=7, run_date=run_date
    )
    assert [day.day for (day,) in collect_rows(recent_approvals, "auth_on")] == [
        3,
        9,
        10,
    ]


@pytest.mark.parametrize(("dedupe", "principal"), [(False, 300), (True, 100)])
def test_approvals_multiply_scorecard_amounts_unless_deduplicated(
    spark, source_of, dedupe, principal
):
    source = source_of(
        users=[customer(1)],
        credit_applications=map(application, range(3)),
        repayments=[instalment(1)],
    )
    row = collect_single_row(
        jobs.manager_scorecard(spark, source, dedupe_applications=dedupe)
    )
    assert (row["approved_users"], row["principal"], row["manager_name"]) == (
        1,
        principal,
        None,
    )


def test_delinquency_is_per_customer_in_scorecard_and_per_order_in_product_rates(
    spark, source_of
):
    source = source_of(
        users=[customer(1)],
        user_orgs=USER_ORG_ROWS,
        credit_applications=[application(1)],
        loan_orders=[make_order(1), make_order(2)],
        repayments=[instalment(1, dpd=30), instalment(2, outstanding_cents=900)],
    )
    assert (
        collect_single_row(jobs.manager_scorecard(spark, source))["dpd30_amount"] == 10
    )
    rates = collect_single_row(jobs.product_delinquency_rates(spark, source))
    assert (
        rates["dpd30_amount"],
        rates["dpd30_amount_pct"],
        rates["dpd30_order_pct"],
    ) == (1, "10.0%", "50.0%")


def test_roster_groups_customers_without_balance_into_one_row(spark, source_of):
    source = source_of(
        users=map(customer, (1, 2, 3)),
        credit_applications=[application(n, user_id=n) for n in (1, 2, 3)],
        repayments=[instalment(1), instalment(2, user_id=2, outstanding_cents=0)],
    )
    assert collect_rows(jobs.manager_borrower_roster(spark, source), "borrower_id") == [
        (None,),
        (1,),
    ]


def test_manager_reports_apply_filter_parameters(spark, source_of):
    source = source_of(
        users=[customer(1)],
        user_managers=[{"user_id": 1, "manager_id": 7}],
        credit_grants=[{"user_id": 1, "auth_at": "2018-07-12"}],
        repayments=[instalment(1, dpd=3), instalment(2, created_at="2018-07-20")],
    )
    assert collect_rows(
        jobs.manager_overdue_orders(spark, source, manager_ids=[7, 8]), "order_id"
    ) == [(1,)]
    assert collect_rows(
        jobs.manager_overdue_customers(spark, source, manager_ids=[7]), "principal"
    ) == [(200,)]
    assert jobs.manager_overdue_customers(
        spark, source, manager_ids=[7], since=date(2018, 7, 11)
    ).isEmpty()
    customer_book = jobs.manager_customer_book(
        spark, source, manager_id=7, loans_since=date(2018, 7, 11)
    )
    assert collect_rows(customer_book, "dpd", "principal") == [(0, 100)]
    assert collect_rows(jobs.customer_manager_lookup(spark, source, user_id=1)) == [
        (1, 7)
    ]


def test_order_period_end_is_an_inclusive_timestamp(spark, source_of):
    orders = [
        make_order(1, created_at="2018-07-31 00:00:00"),
        make_order(2, created_at="2018-07-31 00:00:01"),
    ]
    source = source_of(
        loan_orders=orders, repayments=map(instalment, (1, 2)), user_orgs=USER_ORG_ROWS
    )
    assert collect_rows(jobs.product_orders_by_region(spark, source), "order_id") == [
        (1,)
    ]
    assert (
        jobs.product_orders_by_region(
            spark, source, end=datetime(2018, 7, 31, 23, 59, 59)
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("pad", "months"), [(False, ["2018-10", "2018-9"]), (True, ["2018-09", "2018-10"])]
)
def test_months_are_sorted_lexicographically(spark, source_of, pad, months):
    days = {1: "2018-09-05", 2: "2018-10-05"}
    source = source_of(
        loan_orders=[make_order(n, created_at=day) for n, day in days.items()],
        repayments=map(instalment, days),
        user_orgs=USER_ORG_ROWS,
        decision_log=[make_credit_check(n, 1, 2, day) for n, day in days.items()],
    )
    assert [
        row.month
        for row in jobs.product_monthly_volume(spark, source, pad_month=pad).collect()
    ] == months
    signals = jobs.multi_lender_monthly(
        spark, source, run_date=date(2018, 12, 1), pad_month=pad
    )
    assert [row.month for row in signals.collect()] == months


@pytest.mark.parametrize(
    ("numeric", "tokens"), [(False, ["9", "null", "NA"]), (True, ["12", "12", "NA"])]
)
def test_tokens_compare_as_strings_unless_numeric_max_is_set(
    spark, source_of, numeric, tokens
):
    values = [(1, 9), (1, 12), (2, 12), (2, "null"), (3, "NA")]
    source = source_of(
        decision_log=[make_credit_check(n, *value) for n, value in enumerate(values)]
    )
    hits = jobs.multi_lender_hits(
        spark, source, start=date(2018, 5, 1), end=date(2018, 5, 1), numeric_max=numeric
    )
    assert [token for _, token in collect_rows(hits)] == tokens


def test_negative_counts_are_included_in_hits_but_not_user_count(spark, source_of):
    source = source_of(
        decision_log=[
            make_credit_check(n, n, hits) for n, hits in enumerate([4, -1, "null"])
        ]
    )
    assert collect_rows(
        jobs.multi_lender_monthly(spark, source), "users", "hits", "avg_hits"
    ) == [(1, 3, 3)]
    assert collect_rows(
        jobs.multi_lender_monthly_numeric(spark, source), "users", "hits", "avg_hits"
    ) == [(1, 4, 4)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_funnel,
        jobs.product_orders_by_region,
        jobs.multi_lender_monthly_numeric,
    ],
)
def test_reports_are_sorted_by_first_column_ascending(
    spark, sample_source, large_scale, job
):
    keys = [row[0] for row in job(spark, sample_source).collect()]
    assert len(set(keys)) > 5
    assert keys == sorted(keys)


def test_monthly_volumes_sum_to_total_principal(spark, sample_source):
    volume = (
        jobs.product_monthly_volume(spark, sample_source)
        .agg(F.sum("principal"))
        .first()[0]
    )
    assert collect_single_row(jobs.product_delinquency_rates(spark, sample_source))[
        "principal"
    ] == pytest.approx(volume, abs=0.5)


def test_overdue_export_is_superset_of_overdue_accounts(spark, sample_source):
    overdue_users = set(
        collect_rows(jobs.overdue_accounts(spark, sample_source), "user_id")
    )
    assert (
        set()
        < overdue_users
        < set(
            collect_rows(jobs.overdue_accounts_export(spark, sample_source), "user_id")
        )
    )


def test_daily_funnel_can_deduplicate_per_user_and_day(spark, source_of):
    times = {1: "2018-07-30 09:00", 2: "2018-07-30 15:00"}
    applications = [
        application(n, product_code=4010, created_at=ts, state=150 + 100 * n)
        for n, ts in times.items()
    ]
    source = source_of(credit_applications=applications, loan_snapshots=[make_loan(1)])
    assert collect_rows(jobs.daily_funnel(spark, source)) == [
        (date(2018, 7, 30), 2, 1, 200.0, 200.0)
    ]
    assert collect_rows(jobs.daily_funnel(spark, source, per_user_day=True)) == [
        (date(2018, 7, 30), 1, 1, 100.0, 100.0)
    ]


def test_business_codes_are_configurable(spark, source_of):
    source = source_of(
        credit_applications=[
            application(1, product_code=4043),
            application(2, user_id=3_000_000),
        ],
        credit_limits=[
            {"user_id": user, "base_auth_at": "2017-12-12"} for user in (1, 3_000_000)
        ],
        loan_snapshots=[make_loan(1)],
    )

    def collect_products(**options):
        return collect_rows(
            jobs.portfolio_summary(spark, source, **options),
            "product_code",
            "principal_special",
        )

    assert collect_products() == [(4043, None)]
    assert collect_products(max_gap_days=20, special_type=100) == [(4041, 100.0)]
    assert collect_products(test_accounts=(0, 9)) == [(4040, None)]


def test_rehired_manager_does_not_duplicate_overdue_loans(spark, source_of):
    source = source_of(
        repayments=[instalment(1, dpd=5)],
        user_managers=[{"user_id": 1, "manager_id": 7}],
        managers=[
            {"manager_id": 7, "manager_name": "Lin", "hired_on": day}
            for day in ("2016-01-01", "2018-01-01")
        ],
    )
    assert collect_rows(jobs.overdue_loan_owners(spark, source)) == [
        (1, None, 1, 7, "Lin", 5, 100)
    ]


def test_lending_totals_reconcile_with_ledger_despite_duplicates(spark, awkward_source):
    ledger = collect_rows(
        jobs.disbursement_entries(spark, awkward_source).agg(
            count("*"), F.sum("amount_cents")
        )
    )
    for job in (jobs.lending_by_month, jobs.lending_by_hour):
        assert (
            collect_rows(
                job(spark, awkward_source).agg(F.sum("loans"), F.sum("amount_cents"))
            )
            == ledger
        )
    assert collect_rows(
        jobs.average_loan_size(spark, awkward_source).agg(F.sum("loans"))
    ) == [ledger[0][:1]]


def test_duplicate_instalments_produce_one_reminder(spark, source_of):
    reminders = jobs.upcoming_reminders(
        spark, source_of(repayments=[instalment(1, due_on="2018-08-10")] * 2)
    )
    assert collect_rows(reminders) == [
        (1, 1, date(2018, 8, 10), date(2018, 8, 7), date(2018, 9, 9))
    ]


def test_understated_hit_counts_exclude_null_user_ids(spark, source_of):
    log = [
        make_credit_check(1, None, 9),
        make_credit_check(2, None, 12),
        make_credit_check(3, 5, 9),
        make_credit_check(4, 5, 12),
    ]
    assert collect_rows(
        jobs.understated_hit_counts(spark, source_of(decision_log=log))
    ) == [(5, "9", 12.0)]


def test_future_dated_row_does_not_mask_stale_source(spark, source_of):
    source = source_of(
        loan_orders=[
            make_order(1, created_at="2018-08-01 09:00"),
            make_order(2, created_at="2099-01-01"),
        ]
    )
    result = jobs.source_freshness(spark, source).filter("table_name = 'loan_orders'")
    assert collect_rows(result, "latest_at", "future_rows", "seconds_behind") == [
        (datetime(2018, 8, 1, 9), 1, 3600)
    ]
