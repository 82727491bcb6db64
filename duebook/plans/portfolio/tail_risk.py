"""Monte Carlo simulation of portfolio tail losses under correlated defaults."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import groupby
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline, lit, log, struct

from duebook.clock import RUN_DATE
from duebook.functions.delinquency import SETTLED
from duebook.operators.balances import get_daily_loan_snapshots
from duebook.plans.portfolio.migration import estimate_loss_probabilities
from duebook.sources.warehouse import Source, Warehouse

# Balances within an exposure bucket differ by less than this factor, giving at most 5,500 buckets per tier.
_EXPOSURE_BUCKET_RATIO = 1.008
# Leaves 200 tail scenarios beyond the highest confidence level, 99%.
_NUM_SCENARIOS = 20_000


def portfolio_loss_distribution(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    correlation: float = 0.04,
    confidence_pcts: Sequence[int] = (90, 95, 99),
) -> DataFrame:
    """Estimate value at risk and expected shortfall of loans open on ``run_date`` with a one-factor Gaussian model.

    Each loan defaults with its tier's probability from ``lifetime_loss_projection``, with 100% loss given default.
    Defaults are independent conditional on the systematic factor, which explains the fraction ``correlation`` of each
    loan's risk. The portfolio can therefore be aggregated to counts per tier and exposure bucket, with binomial
    defaults in each. Bucketing changes any scenario's loss by less than 1%, regardless of portfolio size or
    concentration. Scenarios are simulated with a fixed seed.
    """
    if not 0 <= correlation < 1 or not all(
        0 < level < 100 for level in confidence_pcts
    ):
        raise ValueError(
            "the correlation must lie in [0, 1) and each confidence level between 0 and 100"
        )
    tables = Warehouse(spark, source)
    exposure_bucket = floor(log(_EXPOSURE_BUCKET_RATIO, "outstanding_cents")).alias(
        "size_class"
    )
    buckets = (
        get_daily_loan_snapshots(tables.snapshot(run_date))
        .filter(col("tier") != SETTLED)
        .groupBy("tier", exposure_bucket)
        .agg(count("*").alias("loans"), F.sum("outstanding_cents").alias("cents"))
        .collect()
    )
    loss_probabilities = estimate_loss_probabilities(tables["loan_snapshots"])
    total_loans = sum(row.loans for row in buckets)
    total_cents = sum(row.cents for row in buckets)
    losses = np.sort(
        _compute_scenario_losses(sorted(buckets), loss_probabilities, correlation)
    ).clip(max=total_cents)

    def build_risk_metrics(level: int) -> Column:
        tail_losses = losses[_NUM_SCENARIOS * level // 100 :]
        return struct(
            lit(level).alias("confidence_pct"),
            lit(total_loans).cast("long").alias("loans"),
            lit(total_cents).cast("long").alias("outstanding_cents"),
            lit(float(tail_losses[0])).alias("var_cents"),
            lit(float(tail_losses.mean().clip(tail_losses[0], tail_losses[-1]))).alias(
                "shortfall_cents"
            ),
        )

    return spark.range(1, numPartitions=1).select(
        inline(array(*map(build_risk_metrics, sorted(set(confidence_pcts)))))
    )


def _compute_scenario_losses(
    buckets: Sequence[Row], loss_probabilities: Mapping[int, float], correlation: float
) -> np.ndarray:
    """Simulate the total loss for each of ``_NUM_SCENARIOS`` equally likely values of the systematic factor."""
    normal = NormalDist()
    rng = np.random.default_rng(0)
    systematic_shocks = [
        math.sqrt(correlation) * normal.inv_cdf((i + 0.5) / _NUM_SCENARIOS)
        for i in range(_NUM_SCENARIOS)
    ]
    losses = np.zeros(_NUM_SCENARIOS)
    for tier, tier_buckets in groupby(buckets, lambda row: row.tier):
        probability = loss_probabilities.get(tier, 0.0)
        if 0 < probability < 1:
            threshold = normal.inv_cdf(probability)
            probability = np.array(
                [
                    normal.cdf((threshold - shock) / math.sqrt(1 - correlation))
                    for shock in systematic_shocks
                ]
            )
        for row in tier_buckets:
            losses += (
                rng.binomial(row.loans, probability, _NUM_SCENARIOS)
                / row.loans
                * row.cents
            )
    return losses
