"""Test column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, struct

from duebook.functions import dates, delinquency, numbers, payload, rules
from duebook.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Evaluate an expression on each of the given rows, with ANSI mode on and off."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_id_range_for_test_accounts_is_inclusive(evaluate):
    user_ids = [2_999_999, 3_000_000, 5_000_000, 5_000_001, None]
    assert evaluate(rules.is_real_customer(), "user_id long", user_ids) == [
        True,
        False,
        False,
        True,
        None,
    ]


def test_reclassifies_only_early_follow_up_products(evaluate):
    product = rules.reclassify_product(col("code"), col("gap"))
    rows = [(4043, 15), (4043, 14), (4043, -3), (4043, None), (4046, 0)]
    assert evaluate(product, "code int, gap int", rows) == [
        4043,
        4041,
        4041,
        4043,
        4046,
    ]


def test_maps_user_types_to_segments(evaluate):
    segments = evaluate(
        rules.map_user_segment(col("type")), "type int", [3, 240, 230, 200, 2, None]
    )
    assert segments == ["student", "vocational", "worker", "cash_advance", None, None]


def test_tiers_mature_after_1_8_and_31_days(evaluate):
    due_dates = [
        date(2018, month, day)
        for month, day in [(7, 15), (7, 14), (7, 8), (7, 7), (6, 15), (6, 14)]
    ]
    tiers = evaluate(
        delinquency.matured_tier(date(2018, 7, 15)),
        "next_due_on date",
        [*due_dates, None],
    )
    assert tiers == [0, 1, 1, 7, 7, 30, 0]


def test_loan_without_balance_is_settled_regardless_of_dpd(evaluate):
    rows = [(200, 0), (0, -5), (0, 1), (6, 1), (7, 1), (179, 1), (180, 1)]
    assert evaluate(
        delinquency.loan_tier(), "dpd int, outstanding_cents long", rows
    ) == [-1, -1, 0, 1, 7, 30, 180]


def test_format_percent(evaluate):
    cases = {
        (1, 8): "12.5%",
        (1, 1): "100.0%",
        (201, 20_000): "1.01%",
        (-201, 20_000): "-1.01%",
        (201, -20_000): "-1.01%",
        (0, 5): "0.0%",
        (-1, 10**9): "0.0%",
        (10**6, 1): "100000000.0%",
        (9 * 10**18, 9 * 10**18): "100.0%",
        (0, 0): None,
        (None, 3): None,
    }
    assert evaluate(
        numbers.format_percent("a", "b"), "a long, b long", list(cases)
    ) == list(cases.values())


def test_whole_units_round_half_away_from_zero(evaluate):
    assert evaluate(
        numbers.to_whole_units("c"), "c long", [149, 150, 250, -150, None]
    ) == [1.0, 2.0, 3.0, -2.0, None]


def test_weighted_amounts_do_not_overflow(evaluate):
    assert evaluate(
        numbers.multiply_cents("c", "n"), "c long, n long", [(10**18, 10**9)]
    ) == [10**27]


@pytest.mark.parametrize(
    ("rows", "total"), [([], 0), ([(2**62, 4), (2**62, -3)], 2**62)]
)
def test_sum_of_products_is_exact(evaluate, rows, total):
    assert evaluate(numbers.sum_of_products("a", "b"), "a long, b long", rows) == [
        total
    ]


def test_sum_of_products_raises_on_bigint_overflow(evaluate):
    with pytest.raises(Exception, match=f"does not fit in a bigint: {2**64}"):
        evaluate(numbers.sum_of_products("a", "b"), "a long, b long", [(2**62, 4)])


def test_floor_division_rounds_down(evaluate):
    values = [7, 6, -1, -6, 2**62 + 1]
    assert evaluate(numbers.floor_div("n", 3), "n long", values) == [
        n // 3 for n in values
    ]


# Synthetic payload fragments, most intentionally malformed: (text, token, count, state).
PAYLOAD_CASES = [
    ('"f","value":12}', "12", 12, "usable"),
    ('"f","value":07,', "07", 7, "usable"),
    ('"f","value":-1}', "-1", None, "negative"),
    ('"f","value":1.5}', "1", None, "unreadable"),
    ('"f","value":3|5}', "3|5", None, "unreadable"),
    ('"f","value":null}', "null", None, "unreadable"),
    ('"f","value":"7"}', "", None, "unreadable"),
    ('"f","value":12', "12", None, "unreadable"),
    ('"f","value":1234567890}', "1234567890", None, "unreadable"),
    ('"f","value":"7"},{"name":"f","value":8}', "8", 8, "unreadable"),
    ('"f", "value":1}', "", None, "absent"),
    ('"f_bank","value":1}', "", None, "absent"),
    ("注" * 60_000 + '"f","value":4}', "4", 4, "usable"),
    (None, None, None, "absent"),
]


def test_extracts_and_classifies_payload_features(evaluate):
    state = payload.classify_feature_entry(payload.extract_feature_entry("f"))
    feature_struct = struct(
        payload.extract_feature_token("f"), payload.extract_feature_count("f"), state
    )
    results = evaluate(
        feature_struct, "payload string", [case[0] for case in PAYLOAD_CASES]
    )
    assert [tuple(result) for result in results] == [case[1:] for case in PAYLOAD_CASES]


def test_feature_name_is_not_treated_as_regex(evaluate):
    payloads = ['"abc","value":1}', '"a.c","value":2}']
    assert evaluate(
        payload.extract_feature_count("a.c"), "payload string", payloads
    ) == [None, 2]


def test_parse_numeric_token_accepts_only_integers(evaluate):
    tokens = ["07", "-1", "1e3", "1d", "NaN", "Infinity", ""]
    assert evaluate(payload.parse_numeric_token(col("t")), "t string", tokens) == [
        7.0,
        -1.0,
        *[None] * 5,
    ]


def test_format_month(evaluate):
    labels = array(
        *[dates.format_month(col("d"), padded=padded) for padded in (False, True)]
    )
    assert evaluate(labels, "d date", [date(2018, 9, 30)]) == [["2018-9", "2018-09"]]


def test_epoch_micros_ignores_dst_transition(spark, evaluate):
    timestamps = [datetime(2018, 3, day, 2, 30, 0, 7) for day in (10, 11, 12)]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        first, second, third = evaluate(
            dates.epoch_micros("t"), "t timestamp_ntz", timestamps
        )
    assert second - first == third - second == 86_400_000_000
    assert first % 1_000_000 == 7
