"""Delinquency migration reports: roll rates, vintage curves and lifetime loss projections."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import (
    calendar_month_diff,
    is_month_end,
    truncate_to_month,
    next_month_end,
)
from duebook.functions.delinquency import OPEN_TIERS, SETTLED, has_reached_tier
from duebook.functions.numbers import safe_divide, sum_where
from duebook.operators.balances import (
    get_daily_loan_snapshots,
    get_month_end_transitions,
)
from duebook.sources.warehouse import Source, Warehouse

MISSING_TIER = -2
"""Sentinel tier for a loan that has no row at the next month end."""


def roll_rate_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month transition rates between tiers, by loan count and by balance.

    A month end is reported only if the next one has been loaded; otherwise all its loans would appear to be missing.
    """
    transitions = (
        get_month_end_transitions(Warehouse(spark, source)["loan_snapshots"])
        .groupBy(
            col("snapshot_date").alias("from_date"),
            col("tier").alias("from_tier"),
            coalesce("next_tier", lit(MISSING_TIER)).alias("to_tier"),
        )
        .agg(
            count("*").alias("loans"),
            F.sum("outstanding_cents").alias("outstanding_cents"),
        )
    )
    # An unpartitioned window is safe here: the aggregate has only a few rows per month.
    with_month_ends = transitions.withColumn(
        "month_ends", collect_set("from_date").over(Window.partitionBy())
    )
    from_tier_window = Window.partitionBy("from_date", "from_tier")
    return (
        with_month_ends.filter(
            (col("from_tier") != SETTLED)
            & array_contains("month_ends", next_month_end("from_date"))
        )
        .drop("month_ends")
        .withColumn(
            "loan_share", safe_divide("loans", F.sum("loans").over(from_tier_window))
        )
        .withColumn(
            "amount_share",
            safe_divide(
                "outstanding_cents", F.sum("outstanding_cents").over(from_tier_window)
            ),
        )
    )


def vintage_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative default rates by booking month and months on book, based on month-end snapshots."""
    month_end_snapshots = Warehouse(spark, source)["loan_snapshots"].filter(
        is_month_end("snapshot_date")
    )
    loans = month_end_snapshots.groupBy("order_id").agg(
        F.min("booked_on").alias("booked_on"),
        zeroifnull(F.max("principal_cents")).alias("principal_cents"),
        F.min(when(has_reached_tier(codes.DEFAULT_DPD), col("snapshot_date"))).alias(
            "bad_on"
        ),
        F.max("snapshot_date").alias("last_seen_on"),
    )
    vintage_totals = loans.groupBy(
        truncate_to_month("booked_on").alias("vintage"), "bad_on"
    ).agg(
        count("*").alias("loans"),
        F.sum("principal_cents").alias("principal_cents"),
        F.max("last_seen_on").alias("last_seen_on"),
    )
    # An unpartitioned window is safe here: the aggregate has one row per pair of months.
    with_latest_date = vintage_totals.withColumn(
        "latest", F.max("last_seen_on").over(Window.partitionBy())
    )
    vintage_age = calendar_month_diff("latest", "vintage")
    has_defaulted = calendar_month_diff("bad_on", "vintage") <= col("months_on_book")
    return (
        with_latest_date.withColumn(
            "months_on_book",
            explode(when(vintage_age >= 0, sequence(lit(0), vintage_age))),
        )
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("principal_cents").alias("principal_cents"),
            zeroifnull(sum_where(has_defaulted, "loans")).alias("bad_loans"),
            zeroifnull(sum_where(has_defaulted, "principal_cents")).alias(
                "bad_principal_cents"
            ),
        )
        .withColumn("bad_rate", safe_divide("bad_principal_cents", "principal_cents"))
    )


def lifetime_loss_projection(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Project lifetime expected loss per tier as of ``run_date``, assuming historical transition rates persist."""
    tables = Warehouse(spark, source)
    loss_probabilities = estimate_loss_probabilities(tables["loan_snapshots"])
    tier_structs = [
        struct(
            lit(tier).alias("tier"),
            lit(loss_probabilities.get(tier, 0.0)).alias("loss_probability"),
            count_if(col("tier") == tier).alias("loans"),
            zeroifnull(sum_where(col("tier") == tier, "outstanding_cents")).alias(
                "outstanding_cents"
            ),
        )
        for tier in OPEN_TIERS
    ]
    tier_totals = (
        get_daily_loan_snapshots(tables.snapshot(run_date))
        .agg(array(*tier_structs).alias("tiers"))
        .select(inline("tiers"))
    )
    return tier_totals.withColumn(
        "expected_loss_cents", col("outstanding_cents") * col("loss_probability")
    )


def estimate_loss_probabilities(snapshots: DataFrame) -> dict[int, float]:
    """Estimate loss probabilities from all month-end transitions. The driver collects only one count per tier pair."""
    counts = (
        get_month_end_transitions(snapshots)
        .filter(isnotnull("next_tier"))
        .groupBy("tier", "next_tier")
        .count()
        .collect()
    )
    return solve_loss_probabilities(
        {(tier, next_tier): loan_count for tier, next_tier, loan_count in counts}
    )


def solve_loss_probabilities(
    transition_counts: Mapping[tuple[int, int], int],
) -> dict[int, float]:
    """Return each tier's probability of eventually reaching the loss tier, given loan counts per (tier, next tier).

    These are the absorption probabilities of a Markov chain, solved exactly. Tiers that cannot reach the loss tier
    are omitted: their probability is 0, and a closed cycle among them would make the linear system singular.
    """
    at_risk_tiers = [codes.LOSS_DPD]
    for target in at_risk_tiers:
        at_risk_tiers += sorted(
            {tier for tier, next_tier in transition_counts if next_tier == target}
            - {SETTLED, *at_risk_tiers}
        )

    coefficients = np.eye(len(at_risk_tiers))
    for row, tier in enumerate(at_risk_tiers[1:], start=1):
        row_total = sum(
            loan_count
            for (from_tier, _), loan_count in transition_counts.items()
            if from_tier == tier
        )
        coefficients[row] -= [
            transition_counts.get((tier, target), 0) / row_total
            for target in at_risk_tiers
        ]
    loss_indicator = np.eye(len(at_risk_tiers))[0]
    return dict(
        zip(
            at_risk_tiers,
            np.linalg.solve(coefficients, loss_indicator).clip(0, 1).tolist(),
        )
    )
