"""Test that handover reassigns customers within their district and balances manager workloads."""

import random
from collections import Counter, defaultdict

import pytest

from duebook import jobs
from duebook.plans.managers import handover
from duebook.sources.tables import read_table
from tests.support import query, to_sorted_tuples, collect_rows


def assert_balanced_assignments(assignments, source):
    districts, active_managers, managers_by_user = (
        defaultdict(set),
        set(),
        defaultdict(set),
    )
    managers_table = query(
        source, "SELECT manager_id, manager_district, employed FROM managers"
    )
    for manager, district, employed in to_sorted_tuples(managers_table):
        districts[manager] |= {district} - {None}
        active_managers |= {manager} if employed == 1 and manager > 0 else set()
    for user, manager in to_sorted_tuples(
        query(source, "SELECT * FROM user_managers WHERE manager_id > 0")
    ):
        managers_by_user[user].add(manager)
    district_by_manager = defaultdict(
        lambda: None,
        {manager: max(names) for manager, names in districts.items() if names},
    )
    orphaned_customers = sorted(
        (user, max(managers), district_by_manager[max(managers)])
        for user, managers in managers_by_user.items()
        if not managers & active_managers
    )
    assert [row[:3] for row in assignments] == orphaned_customers

    workloads = Counter(
        [manager for managers in managers_by_user.values() for manager in managers]
        + [row[3] for row in assignments]
    )
    for _, _, district, manager, workload in assignments:
        candidates = [
            candidate
            for candidate in active_managers
            if district is not None and district_by_manager[candidate] == district
        ]
        if candidates:
            assert manager in candidates
            assert (
                workload
                == workloads[manager]
                <= min(workloads[candidate] for candidate in candidates) + 1
            )
        else:
            assert (manager, workload) == (0, None)


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source", "empty_source"])
def test_handover_balances_workloads(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_balanced_assignments(
        collect_rows(jobs.manager_book_handover(spark, source)), source
    )


def test_assigns_to_least_loaded_managers_regardless_of_row_order(
    spark, source_of, large_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(handover, "_BLOCK_RANKS", 4)
    rng = random.Random(0)
    districts = ["North"] * 9 + ["north"] * 4 + ["Deserted", None, None]
    managers = [
        {"manager_id": n, "manager_district": name, "employed": n % 2}
        for n, name in enumerate(districts, 1)
    ]
    user_managers = [
        {"user_id": rng.randrange(500), "manager_id": int(rng.triangular(0, 20, 1))}
        for _ in range(600)
    ]
    source = source_of(managers=managers, user_managers=user_managers)
    assignments = collect_rows(
        jobs.manager_book_handover(spark, source, output=str(tmp_path))
    )
    assert_balanced_assignments(assignments, source)
    reordered_source = source_of(
        managers=managers * 2, user_managers=user_managers[::-1] * 2
    )
    jobs.manager_book_handover(spark, reordered_source, output=str(tmp_path))
    assert (
        collect_rows(read_table(spark, str(tmp_path), "manager_book_handover"))
        == assignments
    )
