"""Reports on customers' applications at other lenders, as logged by the risk engine."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, max_by, struct, when

from duebook import codes
from duebook.clock import RUN_DATE
from duebook.functions.dates import format_month, truncate_to_month
from duebook.functions.numbers import safe_divide
from duebook.functions.payload import (
    band_counts,
    extract_feature_count,
    extract_feature_token,
    parse_numeric_token,
)
from duebook.operators.decisions import filter_checks, extract_multi_lender_signals
from duebook.operators.running import join_as_of
from duebook.sources.warehouse import Source, Warehouse


def multi_lender_hits(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2017, 11, 1),
    end: date = date(2017, 11, 30),
    scene: int = codes.MULTI_LENDER_SCENE,
    numeric_max: bool = False,
) -> DataFrame:
    """Return each customer's maximum three-month multi-lender count in a log date range, as a string.

    Unless ``numeric_max`` is set, tokens are compared lexicographically, so ``null`` > ``9`` > ``12``.
    """
    checks_df = filter_checks(Warehouse(spark, source).decisions(start, end), scene)
    tokens_df = checks_df.select(
        "user_id", extract_feature_token(codes.HITS_3M).alias("token")
    )
    return tokens_df.groupBy("user_id").agg(_max_token(numeric_max).alias("hits_3m"))


def multi_lender_monthly(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2018, 4, 1),
    run_date: date = RUN_DATE,
    scene: int = codes.MULTI_LENDER_SCENE,
    numeric_max: bool = False,
    pad_month: bool = False,
) -> DataFrame:
    """Compute the monthly total, mean and histogram of customers' twelve-month multi-lender counts.

    A customer's count is their maximum token, as in ``multi_lender_hits``. Negative sentinels and decisions with a
    null ``user_id`` are included in ``hits`` but not in ``users``. ``multi_lender_monthly_numeric`` excludes both.
    """
    checks_df = filter_checks(
        Warehouse(spark, source).decisions(start, run_date), scene
    )
    customer_hits_df = (
        checks_df.select(
            "user_id",
            truncate_to_month("log_date").alias("month"),
            extract_feature_token(codes.HITS_12M).alias("token"),
        )
        .groupBy("month", "user_id")
        .agg(parse_numeric_token(_max_token(numeric_max)).alias("value"))
    )
    customer_value = when(isnotnull("user_id"), col("value"))
    user_count = count_if(customer_value >= 0)
    # Scale before dividing so that a mean exactly halfway between two thousandths is not rounded down.
    avg_hits = F.round(safe_divide(F.sum("value") * 1000, user_count)) / 1000
    monthly_df = customer_hits_df.groupBy("month").agg(
        user_count.alias("users"),
        F.sum("value").alias("hits"),
        avg_hits.alias("avg_hits"),
        *band_counts(customer_value),
    )
    return monthly_df.withColumn(
        "month", format_month(col("month"), padded=pad_month)
    ).orderBy("month")


def multi_lender_monthly_numeric(
    spark: SparkSession, source: Source, *, scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Compute the monthly multi-lender histogram over the full log, using each customer's maximum usable count."""
    customer_hits_df = (
        filter_checks(Warehouse(spark, source)["decision_log"], scene)
        .filter(isnotnull("user_id"))
        .groupBy(truncate_to_month("log_date").alias("month"), "user_id")
        .agg(F.max(extract_feature_count(codes.HITS_12M)).alias("value"))
        .filter(isnotnull("value"))
    )
    monthly_df = customer_hits_df.groupBy("month").agg(
        count("*").alias("users"),
        F.sum("value").alias("hits"),
        safe_divide(F.sum("value"), count("*")).alias("avg_hits"),
        *band_counts(col("value")),
    )
    return monthly_df.withColumn(
        "month", format_month(col("month"), padded=True)
    ).orderBy("month")


def order_latest_signal(
    spark: SparkSession, source: Source, *, scene: int = codes.MULTI_LENDER_SCENE
) -> DataFrame:
    """Join each order to the latest twelve-month count as of its creation time, with no lookahead."""
    warehouse = Warehouse(spark, source)
    orders_df = (
        warehouse["loan_orders"].select("order_id", "user_id", "created_at").distinct()
    )
    signals_df = extract_multi_lender_signals(
        warehouse["decision_log"], scene
    ).distinct()
    return join_as_of(
        orders_df, signals_df, "user_id", "created_at", "decided_at"
    ).select(*orders_df.columns, "decision_id", "decided_at", "hits_12m")


def _max_token(numeric: bool) -> Column:
    token = col("token")
    return (
        max_by(token, struct(parse_numeric_token(token), token))
        if numeric
        else F.max(token)
    )
