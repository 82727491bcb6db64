"""Reject inference: a scorecard for all applicants, including those who were refused."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from duebook import codes
from duebook.functions.dates import timedelta_to_interval, timestamp_ntz_literal
from duebook.functions.delinquency import has_reached_tier
from duebook.functions.numbers import safe_divide
from duebook.functions.rules import is_credit_request, is_approved, is_real_customer
from duebook.models.applicant_features import (
    build_applicant_features,
    label_early_outcomes,
    with_applicant_features,
)
from duebook.models.classifier import (
    SCORE,
    TEST,
    TRAIN,
    fit_classifier,
    assign_time_split,
    save_model,
    with_probability,
)
from duebook.models.default_risk import SCORE_FROM, TEST_FROM
from duebook.sources.scratch import materialize
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source, Warehouse

BORROWER = "borrower"
APPROVED = "approved"
REFUSED = "refused"
UNDECIDED = "undecided"

# Maximum time the risk engine takes to decide on an application.
_DECISION_DELAY = timedelta(hours=1)


def reject_inference_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    test_from: date = TEST_FROM,
    score_from: date = SCORE_FROM,
    refusal_odds: float = 2.0,
) -> DataFrame:
    """Estimate the probability of early default for all applicants, including refused ones, by fuzzy augmentation.

    A base model trained only on borrowers produces ``borrowers_only_probability``. Refusals also depend on factors
    that the features do not capture, so each refused applicant's odds are multiplied by ``refusal_odds`` to produce
    ``inferred_probability``. ``reject_inference_check`` estimates that factor from bureau reports. Each refused
    applicant is then added to the training data as both a bad and a good example, weighted by that probability and
    its complement, and a second model produces the final ``probability`` for all applicants.

    ``population`` is ``borrower``, ``approved`` (but never borrowed), ``refused`` (never approved) or
    ``undecided`` (no application has a state). Only borrowers and refused applicants are used for training.
    """
    warehouse = Warehouse(spark, source)
    applicants = (
        _build_applicants(warehouse)
        .withColumn(
            "fold",
            assign_time_split(
                col("known_at"),
                timestamp_ntz_literal(test_from),
                timestamp_ntz_literal(score_from),
            ),
        )
        .withColumn("is_bad", when(col("fold") != SCORE, col("is_bad")))
    )
    examples = materialize(
        with_applicant_features(
            materialize(applicants), warehouse["decision_log"], "known_at"
        )
    )
    feature_cols = list(build_applicant_features())
    is_train = col("fold") == TRAIN

    base_model = fit_classifier(examples.filter(is_train), feature_cols, "is_bad")
    base_prob = col("borrowers_only_probability")
    adjusted_prob = (
        refusal_odds * base_prob / (refusal_odds * base_prob + 1 - base_prob)
    )
    inferred = with_probability(
        examples, base_model, "borrowers_only_probability"
    ).withColumn(
        "inferred_probability", when(col("population") == REFUSED, adjusted_prob)
    )

    bad_weight = coalesce(col("is_bad").cast("double"), "inferred_probability")
    augmented = (
        inferred.filter(is_train)
        .withColumn("as_bad", explode(lit([True, False])))
        .withColumn("share", when(col("as_bad"), bad_weight).otherwise(1 - bad_weight))
        .filter(col("share") > 0)
    )
    model = fit_classifier(augmented, feature_cols, "as_bad", "share")
    predictions = with_probability(inferred, model).select(
        "user_id",
        "population",
        "fold",
        "is_bad",
        "borrowers_only_probability",
        "inferred_probability",
        "probability",
    )
    test_predictions = predictions.filter(col("fold") == TEST)
    save_model(
        model,
        test_predictions,
        "is_bad",
        output_folder(spark, output),
        "reject_inference_model",
    )
    return predictions


def reject_inference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each population's default rate with other lenders and the ``refusal_odds`` value it implies.

    Bureau reports cover a random sample of each population; only applicants who borrowed elsewhere are included.
    ``odds_ratio`` is their observed odds of default divided by the odds predicted by the borrowers-only model.
    ``implied_odds_factor`` normalizes that ratio by the borrower population's, to control for differences between
    lenders.
    """
    bureau_reports = (
        Warehouse(spark, source)["bureau_outcomes"]
        .groupBy("user_id")
        .agg(F.max("worst_dpd").alias("dpd"))
    )
    population_stats = (
        reject_inference_model(spark, source)
        .join(bureau_reports.dropna(), "user_id")
        .groupBy("population")
        .agg(
            count("*").alias("reported_users"),
            avg(has_reached_tier(codes.DEFAULT_DPD).cast("double")).alias(
                "bad_rate_elsewhere"
            ),
            avg("borrowers_only_probability").alias("expected_rate"),
        )
    )
    observed = col("bad_rate_elsewhere")
    expected = col("expected_rate")
    odds_ratio = safe_divide(observed * (1 - expected), expected * (1 - observed))
    # An unpartitioned window is safe here because there is only one row per population.
    borrower_odds_ratio = F.max(when(col("population") == BORROWER, odds_ratio)).over(
        Window.partitionBy()
    )
    return population_stats.withColumns(
        {
            "odds_ratio": odds_ratio,
            "implied_odds_factor": safe_divide(odds_ratio, borrower_odds_ratio),
        }
    )


def _build_applicants(warehouse: Warehouse) -> DataFrame:
    """Return one row per applicant with their ``population``, label and feature as-of time (``known_at``).

    ``known_at`` is the time of their first loan, falling back to their first application plus ``_DECISION_DELAY``.
    """
    applicants = (
        warehouse["credit_applications"]
        .filter(is_credit_request() & is_real_customer() & isnotnull("created_at"))
        .groupBy("user_id")
        .agg(F.min("created_at").alias("applied_at"), F.max("state").alias("state"))
    )
    decision_status = (
        when(is_approved(), APPROVED).when(~is_approved(), REFUSED).otherwise(UNDECIDED)
    )
    population = when(isnotnull("start"), BORROWER).otherwise(decision_status)
    decision_time = col("applied_at") + timedelta_to_interval(_DECISION_DELAY)
    return applicants.join(
        label_early_outcomes(warehouse["repayments"]), "user_id", "left"
    ).select(
        "user_id",
        population.alias("population"),
        coalesce("start", decision_time).alias("known_at"),
        "is_bad",
    )
