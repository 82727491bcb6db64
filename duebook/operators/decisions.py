"""Decision log transformations. Features are extracted before any aggregation to avoid shuffling payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    element_at,
    explode,
    isnotnull,
    struct,
    substring_index,
    transform,
)

from duebook import codes
from duebook.functions.payload import (
    extract_all_features,
    extract_device_key,
    extract_feature_count,
)


def filter_checks(
    decisions: DataFrame, scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Keep the decisions for the given ``scene``."""
    return decisions.filter(col("scene") == scene)


def filter_dated_checks(
    decisions: DataFrame, scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Keep the decisions for the given ``scene`` that have a non-null ``user_id`` and ``decided_at``."""
    return filter_checks(decisions, scene).filter(
        isnotnull("user_id") & isnotnull("decided_at")
    )


def extract_multi_lender_signals(
    decisions: DataFrame, scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Return dated checks with a valid twelve-month count, ``hits_12m``. Redelivered records are not deduplicated."""
    hits = _with_pushdown_barrier(extract_feature_count(codes.HITS_12M)).alias(
        "hits_12m"
    )
    signals = filter_dated_checks(decisions, scene).select(
        "user_id", "decided_at", "decision_id", hits
    )
    return signals.filter(isnotnull("hits_12m"))


def extract_first_check_features(
    decisions: DataFrame, features: Sequence[str], scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Return each customer's first check with one column per feature. Missing or invalid values are null."""
    check_struct = struct(
        "decided_at",
        "decision_id",
        *[extract_feature_count(name).alias(name) for name in features]
    )
    parsed = filter_dated_checks(decisions, scene).select(
        "user_id", check_struct.alias("check")
    )
    first_checks = parsed.groupBy("user_id").agg(F.min("check").alias("check"))
    return first_checks.select(
        "user_id", *[col("check")[name].alias(name) for name in features]
    )


def explode_features(decisions: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per distinct ``feature``, with its first raw value as ``token``."""
    feature_names = transform(
        "_entries",
        lambda entry: substring_index(substring_index(entry, '"', 4), '"', -1),
    )
    first_entry = element_at(
        "_entries", array_position("_names", col("feature")).cast("int")
    )
    return (
        decisions.withColumn("_entries", extract_all_features())
        .withColumn("_names", feature_names)
        .withColumn("feature", explode(array_distinct("_names")))
        .withColumn("token", substring_index(first_entry, ":", -1))
        .drop("payload", "_entries", "_names")
    )


def extract_device_links(decisions: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``device_key``) pairs, excluding null users and null or empty keys."""
    user_devices = decisions.select(
        "user_id", _with_pushdown_barrier(extract_device_key()).alias("device_key")
    )
    return user_devices.filter(
        isnotnull("user_id") & (col("device_key") != "")
    ).distinct()


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown.

    Spark pushes filters below a plain projection, which would parse each payload twice.
    """
    return explode(array(column))
