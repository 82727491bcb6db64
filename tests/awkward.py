"""Generator for a small lending dataset that covers the edge cases the source tables allow.

All data is synthetic, including the corrupted payloads. It contains boundary values for every threshold, nulls in any
optional column, duplicate rows and keys, and skew: one customer and one order hold a third of their tables' rows.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from duebook import codes
from tests.support import make_payload

HOT_USER_ID = 18_800_066
USER_IDS = [
    *range(1, 90),
    2_999_999,
    3_000_000,
    5_000_000,
    5_000_001,
    32_258_119,
    6_109_894_031,
]
MANAGER_IDS = [
    -4,
    0,
    0,
    9,
    10,
    22357,
    22357,
    22414,
    22647,
    22647,
    22691,
    22978,
    25242,
    25242,
]
NAMES = [
    "North",
    "North",
    "North",
    "NORTH",
    "North\u3000",
    "",
    "Jos\u00e9",
    "Jose\u0301",
    '华东/"A",B',
]
SNAPSHOT_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2017-11-30 2017-12-31 2018-01-31 2018-02-28 2018-03-31 2018-05-31 2018-06-30 "
        "2018-07-25 2018-07-28 2018-07-31 2018-08-01 2018-08-01 2018-08-01 2018-08-02"
    ).split()
]
BOUNDARY_DATES = [
    datetime.fromisoformat(day)
    for day in (
        "2017-06-01 2017-07-01 2017-09-01 2017-10-01 2017-11-01 2017-11-20 2017-11-30 2017-12-09 2018-03-01 "
        "2018-03-11T02:30 2018-04-01 2018-04-26 2018-06-14 2018-07-01 2018-07-02 2018-07-07 2018-07-15 "
        "2018-07-25 2018-07-25 2018-07-31 2018-08-01"
    ).split()
]
OFFSETS = [
    timedelta(**{unit: sign * size})
    for unit, size in [
        ("days", 0),
        ("microseconds", 1),
        ("seconds", 1),
        ("minutes", 10),
        ("minutes", 30),
        ("days", 1),
    ]
    for sign in (1, -1)
]
DPDS = [0] * 14 + [-1, 1, 1, 2, 6, 7, 29, 30, 179, 180]
CENTS = [0, 0, -150, 1, 50, 300, 700, 1000, 1000, 12_345, 999_950]
FEATURE_VALUES = [*range(14), 549, 550, 650, 700, 999_999_999] * 3
FEATURE_VALUES += [
    "null",
    -1,
    -99,
    '"7"',
    '""',
    1.5,
    "07",
    "NA",
    "3|5",
    "1e3",
    "1d",
    "Infinity",
    "true",
    "-",
    12_345_678_901,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(values: Sequence) -> Callable[[], object]:
        return lambda: rng.choice(values)

    def random_user_id() -> int:
        return HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)

    def random_order_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(2, 150)

    def random_timestamp() -> datetime:
        if rng.random() < 0.2:
            return datetime(2017, 3, 1) + timedelta(seconds=rng.randrange(600 * 86_400))
        return rng.choice(BOUNDARY_DATES) + rng.choice(OFFSETS) + rng.choice(OFFSETS)

    def random_date() -> date:
        return random_timestamp().date()

    def random_payload() -> str:
        feature_names = rng.choices(
            [
                *codes.SCORECARD_FEATURES,
                codes.HITS_12M,
                f"{codes.HITS_12M}_bank",
                "age_years",
            ],
            k=10,
        )
        entries = [
            make_payload(**{name: rng.choice(FEATURE_VALUES)})[1:-1]
            for name in feature_names
        ]
        device_key = rng.choice(
            ['"unknown"', '"ABC"', "null", f'"{rng.randrange(250):x}"']
        )
        payload = (
            "[" + ",".join([*entries, make_payload(device_key=device_key)[1:-1]]) + "]"
        )
        truncated = payload[: rng.randrange(len(payload))]
        multiline = payload.replace(',"value"', ',\n"value"', 2)
        corrupted_payloads = ["", "[]", truncated, f" {payload}", multiline]
        return rng.choice(corrupted_payloads) if rng.random() < 0.15 else payload

    def generate_rows(
        num_rows: int,
        required_columns: Sequence[str],
        duplicate_ratio: float = 0.1,
        **generators: Callable[[], object],
    ) -> list[dict]:
        rows = [
            {
                name: (
                    generate()
                    if name in required_columns or rng.random() > 0.07
                    else None
                )
                for name, generate in generators.items()
            }
            for _ in range(num_rows)
        ]
        rows += rng.choices(rows, k=int(num_rows * duplicate_ratio))
        rng.shuffle(rows)
        return rows

    random_name = one_of(NAMES)
    random_cents = one_of(CENTS)
    random_dpd = one_of(DPDS)
    random_manager_id = one_of(MANAGER_IDS)
    random_state = one_of([200, 349, 350, 350, 350, 400])
    next_id = iter(range(10**12, 10**13)).__next__
    region_generators = {
        "business": random_name,
        "district": random_name,
        "center": random_name,
    }
    return {
        "users": generate_rows(
            250,
            ["user_id"],
            user_id=random_user_id,
            manager_id=random_manager_id,
            user_type=one_of([0, 1, 3, 200, 220, 220, 230, 230, 240, 999]),
            used_credit_cents=random_cents,
            credit_limit_cents=random_cents,
            base_auth_date=random_timestamp,
            base_auth_at=random_timestamp,
            auth_on=random_date,
            **region_generators,
            parent_company=random_name,
            company=random_name,
            area=random_name,
        ),
        "managers": generate_rows(
            14,
            ["manager_id"],
            duplicate_ratio=0.3,
            manager_id=random_manager_id,
            manager_name=random_name,
            employed=one_of([0, 1, 1]),
            manager_department=random_name,
            manager_district=random_name,
            manager_center=random_name,
            hired_on=random_date,
        ),
        "credit_limits": generate_rows(
            200, ["user_id"], user_id=random_user_id, base_auth_at=random_timestamp
        ),
        "credit_grants": generate_rows(
            150,
            ["user_id"],
            user_id=one_of([*USER_IDS, HOT_USER_ID, HOT_USER_ID]),
            auth_at=random_timestamp,
        ),
        "user_managers": generate_rows(
            250, ["user_id"], user_id=random_user_id, manager_id=random_manager_id
        ),
        "user_orgs": generate_rows(
            150, ["org_user_id"], org_user_id=random_user_id, **region_generators
        ),
        "credit_applications": generate_rows(
            2500,
            ["application_id"],
            duplicate_ratio=0,
            application_id=next_id,
            user_id=random_user_id,
            business_type=one_of([10, 40, 40]),
            product_code=one_of(
                [1010, 4010, 4010, 4010, 4010, 4040, 4041, 4043, 4043, 4043, 4046, 4047]
            ),
            state=random_state,
            credit_type=one_of([10, 20, 30, 40, 130]),
            channel=one_of([100, 300, 300]),
            created_at=random_timestamp,
        ),
        "loan_orders": generate_rows(
            600,
            ["order_id"],
            order_id=random_order_id,
            user_id=random_user_id,
            created_at=random_timestamp,
            amount_cents=random_cents,
            state=random_state,
            product_line=one_of([202001, 202013, 202013, 202013]),
        ),
        "repayments": generate_rows(
            1200,
            ["order_id"],
            order_id=random_order_id,
            instalment_no=one_of([0, 1, 1, 2, 3, 12]),
            user_id=random_user_id,
            created_at=random_timestamp,
            due_on=random_date,
            principal_cents=random_cents,
            outstanding_cents=random_cents,
            dpd=random_dpd,
            settled_dpd=one_of([*DPDS, *[None] * 20]),
        ),
        "loan_snapshots": generate_rows(
            3000,
            ["order_id", "snapshot_date"],
            order_id=random_order_id,
            user_id=random_user_id,
            snapshot_date=one_of(SNAPSHOT_DAYS),
            booked_on=random_date,
            order_type=one_of([100, 110, 250]),
            principal_cents=random_cents,
            outstanding_cents=random_cents,
            dpd=random_dpd,
            next_due_on=random_date,
        ),
        "decision_log": generate_rows(
            900,
            ["decision_id", "log_date"],
            decision_id=next_id,
            user_id=random_user_id,
            log_date=lambda: rng.choice(BOUNDARY_DATES).date(),
            decided_at=random_timestamp,
            scene=one_of([231010, 231050, 231050, 231050]),
            payload=random_payload,
        ),
        "bureau_outcomes": generate_rows(
            80,
            ["user_id"],
            user_id=random_user_id,
            reported_on=random_date,
            other_loans=one_of([0, 1, 3]),
            worst_dpd=random_dpd,
        ),
    }
