"""Point-in-time applicant features and early-default labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    least,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from duebook import codes
from duebook.functions.dates import truncate_to_day
from duebook.functions.delinquency import lateness
from duebook.functions.payload import extract_feature_count
from duebook.operators.joins import join_skewed

OUTCOME_DAYS = 120

_INPUT_COLUMNS = (*codes.SCORECARD_FEATURES, "age_years")


def build_applicant_features() -> dict[str, Column]:
    """Return the model feature expressions, each centred on a typical value. Missing values are imputed as 0."""
    scaled_features = {
        "bureau": (least(coalesce(codes.BUREAU_SCORE, lit(650)), lit(1000)) - 650)
        / 100,
        "hits_3m": log((col(codes.HITS_3M) + 1) / 2),
        "hits_12m": log((col(codes.HITS_12M) + 1) / 4),
        "income": log((col("monthly_income") + 500) / 6500),
        "phone_age": log((col("phone_months") + 1) / 25),
        "age": log((col("age_years") + 1) / 30),
    }
    return {name: zeroifnull(value) for name, value in scaled_features.items()}


def with_applicant_features(
    customers: DataFrame, decisions: DataFrame, as_of_col: str
) -> DataFrame:
    """Add the applicant features, using the latest valid value of each input as of ``as_of_col``.

    ``customers`` must have one row per customer.
    """
    parsed = decisions.select(
        "user_id",
        "decided_at",
        "decision_id",
        *[extract_feature_count(c).alias(c) for c in _INPUT_COLUMNS]
    )
    customer_decisions = join_skewed(
        parsed, customers.select("user_id", as_of_col), ["user_id"]
    )
    latest_inputs = (
        customer_decisions.filter(col("decided_at") <= col(as_of_col))
        .groupBy("user_id")
        .agg(
            *[
                F.max(when(isnotnull(c), struct("decided_at", "decision_id", c)))[
                    c
                ].alias(c)
                for c in _INPUT_COLUMNS
            ]
        )
    )
    feature_cols = [
        value.alias(name) for name, value in build_applicant_features().items()
    ]
    return customers.join(latest_inputs, "user_id", "left").select(
        *customers.columns, *feature_cols
    )


def label_early_outcomes(repayments: DataFrame) -> DataFrame:
    """Return one row per borrower with their first loan time (``start``) and early-default label (``is_bad``).

    ``is_bad`` is true if an instalment due within ``OUTCOME_DAYS`` of ``start`` defaulted.
    """
    borrowers = (
        repayments.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("start"),
            F.min(when(lateness() >= codes.DEFAULT_DPD, col("due_on"))).alias(
                "first_default_due_on"
            ),
        )
        .filter(isnotnull("start"))
    )
    is_early_default = (
        datediff("first_default_due_on", truncate_to_day("start")) <= OUTCOME_DAYS
    )
    return borrowers.select(
        "user_id", "start", is_early_default.eqNullSafe(True).alias("is_bad")
    )
