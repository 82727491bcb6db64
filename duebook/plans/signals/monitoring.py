"""Coverage and drift monitoring for the risk engine's input features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from duebook import codes
from duebook.functions.dates import truncate_to_month
from duebook.functions.payload import (
    VALUE_STATES,
    band_lower_bound,
    extract_feature_count,
    extract_feature_entry,
    classify_feature_entry,
)
from duebook.operators.decisions import filter_checks
from duebook.sources.warehouse import Source, Warehouse

# Lower bounds of the bins used to measure each feature's drift.
DRIFT_BANDS = {
    codes.HITS_3M: codes.HIT_BANDS,
    codes.HITS_12M: codes.HIT_BANDS,
    codes.BUREAU_SCORE: (0, 550, 600, 650, 700),
}


def feature_coverage(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = codes.SCORECARD_FEATURES,
    scene: int = codes.MULTI_LENDER_SCENE,
) -> DataFrame:
    """Count usable, negative, unreadable and absent values per day and feature.

    An outage is flagged when fewer than half of the values are usable.
    """
    entries_df = filter_checks(Warehouse(spark, source)["decision_log"], scene).select(
        "decision_id",
        "log_date",
        *[extract_feature_entry(name).alias(name) for name in features],
    )
    decisions_df = entries_df.withColumns(
        {name: classify_feature_entry(col(name)) for name in features}
    ).distinct()
    return (
        decisions_df.unpivot("log_date", list(features), "feature", "state")
        .groupBy("log_date", "feature")
        .agg(
            count("*").alias("decisions"),
            *[count_if(col("state") == s).alias(s) for s in VALUE_STATES],
        )
        .withColumn("outage", 2 * col("usable") < col("decisions"))
    )


def feature_drift(
    spark: SparkSession,
    source: Source,
    *,
    base_month: date = date(2017, 11, 1),
    scene: int = codes.MULTI_LENDER_SCENE,
) -> DataFrame:
    """Compute each monitored feature's monthly population stability index (PSI) against ``base_month``.

    Missing values get their own bin, and 0.5 is added to every bin count to avoid empty bins. As a rule of thumb,
    a PSI above 0.1 warrants investigation and one above 0.25 indicates significant drift.
    """
    checks_df = filter_checks(Warehouse(spark, source)["decision_log"], scene)
    feature_cols = [extract_feature_count(name).alias(name) for name in DRIFT_BANDS]
    decisions_df = checks_df.select(
        "decision_id", truncate_to_month("log_date").alias("log_month"), *feature_cols
    ).distinct()
    histograms_df = decisions_df.groupBy("log_month").agg(
        count("*").alias("decisions"),
        *[_histogram(name, bands).alias(name) for name, bands in DRIFT_BANDS.items()],
    )
    monthly_df = histograms_df.unpivot(
        ["log_month", "decisions"], list(DRIFT_BANDS), "feature", "counts"
    )
    base_month_counts = when(
        col("log_month") == base_month.replace(day=1), col("counts")
    )
    baseline = coalesce(
        F.max(base_month_counts).over(Window.partitionBy("feature")),
        transform("counts", lambda n: n * 0),
    )
    psi_terms = zip_with(
        _smoothed_proportions(col("counts")),
        _smoothed_proportions(col("base")),
        lambda p, q: (p - q) * log(p / q),
    )
    return monthly_df.withColumn("base", baseline).select(
        "feature", "log_month", "decisions", _array_sum(psi_terms).alias("psi")
    )


def _histogram(feature: str, bands: Sequence[int]) -> Column:
    band = band_lower_bound(col(feature), bands)
    return array(
        count_if(isnull(feature)),
        *[count_if(band == lower_bound) for lower_bound in bands],
    )


def _smoothed_proportions(counts: Column) -> Column:
    return transform(
        counts, lambda n: (n + 0.5) / (_array_sum(counts) + 0.5 * size(counts))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
