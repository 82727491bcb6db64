"""Test fraud detection on small datasets with injected patterns. All customers, devices and managers are synthetic."""

import random

from duebook import jobs
from tests.support import make_payload, collect_rows


def make_device_events(*user_device_pairs):
    return [
        {
            "decision_id": n,
            "user_id": user,
            "log_date": "2018-01-01",
            "payload": make_payload(device_key=f'"{device}"'),
        }
        for n, (user, device) in enumerate(user_device_pairs)
    ]


def make_defaulted_loans(*users):
    return [{"order_id": n, "user_id": user, "dpd": 30} for n, user in enumerate(users)]


CHAINED_DEVICE_EVENTS = make_device_events(
    (9, "a"),
    (2, "a"),
    (2, "b"),
    (3, "b"),
    (3, "c"),
    (4, "c"),
    (4, "d"),
    (8, "d"),
    (8, "e"),
    (8, "e"),
)
DISCONNECTED_DEVICE_EVENTS = make_device_events(
    (20, "f"),
    (21, "f"),
    (30, "unknown"),
    (9, "unknown"),
    (None, "a"),
    (None, "f"),
    (31, "A"),
)


def test_proximity_picks_nearest_defaulter_and_breaks_ties_by_lowest_id(
    spark, source_of, large_scale
):
    source = source_of(
        decision_log=CHAINED_DEVICE_EVENTS + DISCONNECTED_DEVICE_EVENTS,
        repayments=make_defaulted_loans(8, 9, 9, 77, None),
    )
    assert collect_rows(jobs.default_proximity(spark, source)) == [
        (2, 1, 9),
        (3, 2, 8),
        (4, 1, 8),
    ]


def test_proximity_is_empty_without_defaulters(spark, source_of):
    assert jobs.default_proximity(
        spark, source_of(decision_log=CHAINED_DEVICE_EVENTS)
    ).isEmpty()


def test_ring_device_count_includes_unshared_devices(spark, source_of):
    rings_df = jobs.shared_device_rings(
        spark,
        source_of(
            decision_log=CHAINED_DEVICE_EVENTS + DISCONNECTED_DEVICE_EVENTS,
            repayments=make_defaulted_loans(8, 9, 9),
        ),
    )
    assert collect_rows(rings_df.drop("user_id").distinct()) == [
        (2, 5, 5, 2),
        (20, 2, 1, 0),
    ]


def test_flags_only_anomalous_managers_with_correct_signal(spark, source_of):
    rng = random.Random(1)
    manager_by_user = {
        manager * 100 + n: manager for manager in range(1, 31) for n in range(60)
    } | {9_999: 99}
    applications, devices, instalments = [], [], []
    for user, manager in manager_by_user.items():
        state = 350 if rng.random() < (1 if manager == 1 else 0.6) else 200
        applications.append(
            {"application_id": user, "user_id": user, "credit_type": 10, "state": state}
        )
        devices.append(
            (
                user,
                (
                    "abcdef"
                    if rng.random() < (0.6 if manager == 2 else 0.1)
                    else f"{user:x}"
                ),
            )
        )
        dpd = 30 if rng.random() < {3: 0.5, 99: 1}.get(manager, 0.1) else 0
        instalments.append(
            {
                "order_id": user,
                "user_id": user,
                "instalment_no": 1,
                "due_on": "2018-01-01",
                "dpd": dpd,
            }
        )
    source = source_of(
        user_managers=[
            {"user_id": user, "manager_id": manager}
            for user, manager in manager_by_user.items()
        ]
        * 2,
        credit_applications=applications,
        decision_log=make_device_events(*devices),
        repayments=instalments,
    )
    flagged_df = jobs.manager_anomaly_scores(spark, source).filter("flagged")
    expected = [(1, 60, "approval"), (2, 60, "shared_device"), (3, 60, "early_default")]
    assert collect_rows(flagged_df, "manager_id", "customers", "main_sign") == expected


def test_large_portfolios_are_not_flagged_for_normal_variation(spark, source_of):
    approval_rates = {manager: 0.45 + manager / 150 for manager in range(1, 31)} | {
        31: 0.95
    }
    customers = [
        (manager * 10_000 + n, manager, n / 2_000)
        for manager in approval_rates
        for n in range(2_000)
    ]
    source = source_of(
        user_managers=[
            {"user_id": user, "manager_id": manager} for user, manager, _ in customers
        ],
        credit_applications=[
            {
                "application_id": user,
                "user_id": user,
                "credit_type": 10,
                "state": 350 * (quantile < approval_rates[manager]),
            }
            for user, manager, quantile in customers
        ],
    )
    assert collect_rows(
        jobs.manager_anomaly_scores(spark, source).filter("flagged"), "manager_id"
    ) == [(31,)]


def test_every_manager_with_customers_gets_one_finite_score(
    spark, awkward_source, empty_source
):
    scores = collect_rows(
        jobs.manager_anomaly_scores(spark, awkward_source),
        "manager_id",
        "anomaly_score",
    )
    assert [manager for manager, _ in scores] == [
        9,
        10,
        22357,
        22414,
        22647,
        22691,
        22978,
        25242,
    ]
    assert all(0 <= score < 10 for _, score in scores)
    assert jobs.manager_anomaly_scores(spark, empty_source).isEmpty()
