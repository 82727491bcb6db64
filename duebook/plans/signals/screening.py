"""Feature screening: measure how well decision features separate bad borrowers from good ones.

A borrower's features come from their first multi-lender check. A borrower is labeled bad if any of their seasoned
instalments (those old enough to have an observable outcome) has been in default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    zeroifnull,
)

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.numbers import floor_div, safe_divide, multiply_cents
from duebook.functions.payload import band_lower_bound
from duebook.operators.balances import label_borrower_outcomes
from duebook.operators.cutoffs import with_rejection_shares
from duebook.operators.decisions import extract_first_check_features
from duebook.operators.joins import union_by_name
from duebook.operators.running import with_preceding_aggregates
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse

NO_BAND = -1
NO_BIN = 0

# Values have at most nine digits, so this bounds both the number of blocks and the distinct values per block.
_VALUE_BLOCK_SIZE = 2**15
_OUTCOME_COLUMNS = ("goods", "bads")


def multi_lender_band_risk(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the bad rate per multi-lender band and the impact of rejecting that band and all higher ones."""
    band = coalesce(band_lower_bound(col(codes.HITS_12M)), lit(NO_BAND))
    band_counts_df = (
        _get_labeled_borrowers(Warehouse(spark, source), [codes.HITS_12M], run_date)
        .groupBy(band.alias("band"))
        .agg(count("*").alias("borrowers"), count_if("is_bad").alias("bad_borrowers"))
    )
    return with_rejection_shares(band_counts_df, desc("band"))


def feature_information_value(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = codes.SCORECARD_FEATURES,
    bins: int = 5,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute weight of evidence (WoE) per feature and equal-frequency bin, and each feature's information value.

    Tied values share a bin, and bin 0 holds borrowers with a missing value. Each bin's good and bad counts are
    smoothed by adding 0.5 to avoid an infinite WoE.
    """
    histogram_df = _build_value_histogram(Warehouse(spark, source), features, run_date)
    preceding_count = col("goods_before") + col("bads_before")
    bin_number = (
        floor_div(bins * preceding_count, col("all_goods") + col("all_bads")) + 1
    )
    binned_df = union_by_name(
        [
            _with_cumulative_counts(histogram_df).withColumn(
                "bin", bin_number.cast("int")
            ),
            histogram_df.filter(isnull("value")).withColumn("bin", lit(NO_BIN)),
        ]
    )
    bin_counts_df = binned_df.groupBy("feature", "bin").agg(
        *[F.sum(name).alias(name) for name in _OUTCOME_COLUMNS]
    )
    feature_window = Window.partitionBy("feature")
    good_share, bad_share = [
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(feature_window)
        for name in _OUTCOME_COLUMNS
    ]
    woe_df = bin_counts_df.withColumns(
        {"woe": log(good_share / bad_share), "gap": good_share - bad_share}
    )
    return woe_df.withColumn(
        "information_value", F.sum(col("gap") * col("woe")).over(feature_window)
    ).drop("gap")


def feature_discrimination(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = codes.SCORECARD_FEATURES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic per feature.

    An AUC below 0.5 means that higher values indicate lower risk. Both metrics are derived from cumulative counts
    per distinct value, which avoids a pairwise comparison of borrowers.
    """
    cumulative_df = _with_cumulative_counts(
        _build_value_histogram(Warehouse(spark, source), features, run_date)
    )
    # Ensure every feature gets an output row, even if all of its values are null.
    feature_names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(features))).alias("feature")
    )
    doubled_u_statistic = F.sum(
        multiply_cents("bads", 2 * col("goods_before") + col("goods"))
    )
    good_cdf, bad_cdf = [
        safe_divide(col(f"{name}_before") + col(name), f"all_{name}")
        for name in _OUTCOME_COLUMNS
    ]
    return (
        union_by_name([cumulative_df, feature_names_df])
        .groupBy("feature")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in _OUTCOME_COLUMNS],
            safe_divide(
                doubled_u_statistic, 2 * multiply_cents(F.sum("goods"), F.sum("bads"))
            ).alias("auc"),
            F.max(F.abs(bad_cdf - good_cdf)).alias("ks"),
        )
    )


def _get_labeled_borrowers(
    warehouse: Warehouse, features: Sequence[str], run_date: date
) -> DataFrame:
    first_checks_df = extract_first_check_features(warehouse["decision_log"], features)
    return label_borrower_outcomes(warehouse["repayments"], run_date).join(
        first_checks_df, "user_id", "left"
    )


def _build_value_histogram(
    warehouse: Warehouse, features: Sequence[str], run_date: date
) -> DataFrame:
    """Count ``goods`` and ``bads`` per feature and value, materializing the result so the log is parsed only once."""
    values_df = _get_labeled_borrowers(warehouse, features, run_date).unpivot(
        "is_bad", list(features), "feature", "value"
    )
    is_bad = col("is_bad")
    return materialize(
        values_df.groupBy("feature", "value").agg(
            count_if(~is_bad).alias("goods"), count_if(is_bad).alias("bads")
        )
    )


def _with_cumulative_counts(histogram_df: DataFrame) -> DataFrame:
    """Drop null values and add each feature's good and bad counts at lower values (``_before``) and in total (``all_``)."""
    non_null_df = histogram_df.filter(isnotnull("value"))
    cumulative_df = with_preceding_aggregates(
        non_null_df,
        ["feature"],
        "value",
        dict.fromkeys(_OUTCOME_COLUMNS, F.sum),
        _VALUE_BLOCK_SIZE,
    )
    feature_totals_df = non_null_df.groupBy("feature").agg(
        *[F.sum(name).alias(f"all_{name}") for name in _OUTCOME_COLUMNS]
    )
    return cumulative_df.fillna(
        0, [f"{name}_before" for name in _OUTCOME_COLUMNS]
    ).join(broadcast(feature_totals_df), "feature")
