"""Decision log extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.payload import (
    band_counts,
    extract_device_key,
    extract_feature_count,
    extract_feature_token,
    parse_numeric_token,
)
from duebook.operators.decisions import filter_checks
from duebook.sources.warehouse import Source, Warehouse


def logged_decisions(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2018, 4, 1),
    end: date = RUN_DATE
) -> DataFrame:
    """Return decisions logged between ``start`` and ``end``, inclusive."""
    return Warehouse(spark, source).decisions(start, end)


def decision_tokens(
    spark: SparkSession, source: Source, *, feature: str = codes.HITS_12M
) -> DataFrame:
    """Extract ``feature`` from each decision as the string token used by the multi-lender reports."""
    decisions = Warehouse(spark, source)["decision_log"]
    return decisions.select(
        "decision_id",
        "user_id",
        "log_date",
        extract_feature_token(feature).alias("token"),
    )


def decision_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the device key of each decision, or an empty string if the payload has none."""
    decisions = Warehouse(spark, source)["decision_log"]
    return decisions.select(
        "decision_id", "user_id", "decided_at", extract_device_key().alias("device_key")
    )


def token_vocabulary(
    spark: SparkSession, source: Source, *, feature: str = codes.HITS_12M
) -> DataFrame:
    """Return each distinct token of ``feature`` with its row count and parsed value, to detect new sentinel values."""
    decisions = Warehouse(spark, source)["decision_log"]
    token_counts = decisions.groupBy(extract_feature_token(feature).alias("token")).agg(
        count("*").alias("log_rows")
    )
    return token_counts.withColumn("read_as", parse_numeric_token(col("token")))


def hit_bands_by_scene(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per decision scene, banded by their maximum twelve-month multi-lender count."""
    decisions = Warehouse(spark, source)["decision_log"].filter(isnotnull("user_id"))
    max_hits = decisions.groupBy("scene", "user_id").agg(
        F.max(extract_feature_count(codes.HITS_12M)).alias("hits")
    )
    return max_hits.groupBy("scene").agg(*band_counts(col("hits")))


def understated_hit_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose lexicographic and numeric maximum twelve-month hit counts differ, e.g. "9" vs. 12."""
    checks = filter_checks(Warehouse(spark, source)["decision_log"]).filter(
        isnotnull("user_id")
    )
    customers = (
        checks.select("user_id", extract_feature_token(codes.HITS_12M).alias("token"))
        .groupBy("user_id")
        .agg(
            F.max("token").alias("text_max"),
            F.max(parse_numeric_token(col("token"))).alias("numeric_max"),
        )
    )
    return customers.filter(
        ~parse_numeric_token(col("text_max")).eqNullSafe(col("numeric_max"))
    )
