"""Stratified loan sampling for manual credit review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from duebook.clock import RUN_DATE
from duebook.functions.delinquency import is_active
from duebook.functions.numbers import safe_divide
from duebook.operators.balances import get_daily_loan_snapshots
from duebook.operators.ranking import top_n_per_group
from duebook.sources.warehouse import Source, Warehouse


def loan_review_sample(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    size: int = 100,
    seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` open loans per overdue tier, with sampling weights that scale up to the tier's loan count.

    Selects the loans with the lowest seeded hash of ``order_id``. Sampling is uniform within a tier and deterministic
    for a given seed, regardless of row order, duplicates or partitioning.
    """
    snapshot = get_daily_loan_snapshots(Warehouse(spark, source).snapshot(run_date))
    loans = snapshot.filter(is_active()).select("order_id", "tier", "outstanding_cents")
    sampled_loans = top_n_per_group(
        loans,
        ["tier"],
        [xxhash64(lit(seed).cast("long"), "order_id"), col("order_id")],
        size,
    )
    tier_sizes = loans.groupBy("tier").agg(count("*").alias("tier_loans"))
    weight = safe_divide("tier_loans", least("tier_loans", lit(size)))
    return sampled_loans.join(tier_sizes, "tier").select(
        *loans.columns, "tier_loans", weight.alias("weight")
    )
