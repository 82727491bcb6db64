"""Overdue tiers and per-tier delinquency metrics.

The aggregates expect one row per customer or order, with its maximum ``dpd`` and total ``outstanding_cents``.
Pre-aggregating to that grain turns every distinct count into a plain count, which Spark computes in a single pass.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from duebook import codes
from duebook.functions.numbers import ColumnOrName, sum_where, to_units

SETTLED = -1
CURRENT = 0
OPEN_TIERS = (CURRENT, *codes.ALL_TIERS)


def is_active() -> Column:
    """Check whether any principal is outstanding."""
    return col("outstanding_cents") > 0


def has_reached_tier(tier: int) -> Column:
    return col("dpd") >= tier


def lateness() -> Column:
    """Return the greater of an instalment's current DPD and its DPD at settlement, or null if both are null."""
    return greatest("dpd", "settled_dpd")


def loan_tier() -> Column:
    """Return ``SETTLED`` if there is no balance, else the highest tier that ``dpd`` has reached, else ``CURRENT``."""
    tier = when(~is_active(), SETTLED)
    for threshold in reversed(codes.ALL_TIERS):
        tier = tier.when(has_reached_tier(threshold), threshold)
    return tier.otherwise(CURRENT)


def is_matured(tier: int, cutoff: date) -> Column:
    """Check whether ``next_due_on`` is far enough before the cutoff for the tier to be reachable."""
    return col("next_due_on") <= cutoff - timedelta(days=codes.MATURITY_DAYS[tier])


def matured_tier(cutoff: date) -> Column:
    """Return the highest tier for which the customer has matured, or 0 if there is none."""
    return greatest(
        lit(CURRENT),
        *[when(is_matured(tier, cutoff), tier) for tier in codes.OVERDUE_TIERS],
    )


def tier_counts(tiers: Sequence[int], entity: str) -> list[Column]:
    """Count the rows at or above each tier, as ``dpd<N>_<entity>``."""
    return [
        count_if(has_reached_tier(tier)).alias(f"dpd{tier}_{entity}") for tier in tiers
    ]


def tier_balances_cents(tiers: Sequence[int]) -> list[Column]:
    """Sum the balances of rows at or above each tier, as ``dpd<N>_cents``; 0 if no rows match."""
    return [
        zeroifnull(sum_where(has_reached_tier(tier), "outstanding_cents")).alias(
            f"dpd{tier}_cents"
        )
        for tier in tiers
    ]


def tier_balances_units(
    tiers: Sequence[int],
    cents: ColumnOrName = "outstanding_cents",
    convert: Callable[[Column], Column] = to_units,
) -> list[Column]:
    """Sum the balances of rows at or above each tier in currency units, as ``dpd<N>_amount``; null if no rows match."""
    return [
        convert(sum_where(has_reached_tier(tier), cents)).alias(f"dpd{tier}_amount")
        for tier in tiers
    ]


def maturity_counts(cutoff: date) -> list[Column]:
    """Count ``matured<N>_users`` and ``dpd<N>_users``. Above tier 1, only matured customers count as overdue."""
    counts = []
    for tier in codes.OVERDUE_TIERS:
        matured = is_matured(tier, cutoff)
        overdue = (
            has_reached_tier(tier) if tier == 1 else has_reached_tier(tier) & matured
        )
        counts += [
            count_if(matured).alias(f"matured{tier}_users"),
            count_if(overdue).alias(f"dpd{tier}_users"),
        ]
    return counts
