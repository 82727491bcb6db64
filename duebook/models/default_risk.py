"""Application scorecard: predicts early default among new borrowers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, when

from duebook.functions.dates import timestamp_ntz_literal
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
from duebook.operators.cutoffs import with_rejection_shares
from duebook.operators.ranking import assign_quantile_bands
from duebook.sources.scratch import materialize
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source, Warehouse

TEST_FROM = date(2017, 12, 1)
SCORE_FROM = date(2018, 3, 1)


def default_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    test_from: date = TEST_FROM,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Score each borrower's probability of early default, using risk engine features as of their first loan.

    The model is trained on borrowers who started before ``test_from`` and tested on those who started from then until
    ``score_from``. Outcomes for later borrowers are not yet known, so their ``is_bad`` is null.
    """
    warehouse = Warehouse(spark, source)
    borrowers = (
        label_early_outcomes(warehouse["repayments"])
        .withColumn(
            "fold",
            assign_time_split(
                col("start"),
                timestamp_ntz_literal(test_from),
                timestamp_ntz_literal(score_from),
            ),
        )
        .withColumn("is_bad", when(col("fold") != SCORE, col("is_bad")))
    )
    examples = materialize(
        with_applicant_features(
            materialize(borrowers), warehouse["decision_log"], "start"
        )
    )
    model = fit_classifier(
        examples.filter(col("fold") == TRAIN),
        list(build_applicant_features()),
        "is_bad",
    )
    predictions = with_probability(examples, model).select(
        "user_id", "fold", "is_bad", "probability"
    )
    save_model(
        model,
        predictions.filter(col("fold") == TEST),
        "is_bad",
        output_folder(spark, output),
        "default_risk_model",
    )
    return predictions


def default_score_gains(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    test_from: date = TEST_FROM,
    score_from: date = SCORE_FROM,
    bands: int = 10,
) -> DataFrame:
    """Fit the default risk model and return its gains table on the test set.

    Borrowers are split into equal-sized ``bands``, riskiest first. Compare ``predicted_rate`` with ``bad_rate`` to
    check calibration. ``refused_share`` and ``caught_share`` are cumulative over each band and all riskier bands.
    """
    predictions = default_risk_model(
        spark, source, output=output, test_from=test_from, score_from=score_from
    )
    test_predictions = predictions.filter(col("fold") == TEST)
    band_stats = (
        assign_quantile_bands(
            test_predictions, [desc("probability"), asc("user_id")], bands
        )
        .groupBy("band")
        .agg(
            F.min("probability").alias("cutoff"),
            count("*").alias("borrowers"),
            count_if("is_bad").alias("bad_borrowers"),
            avg("probability").alias("predicted_rate"),
        )
    )
    return with_rejection_shares(band_stats, asc("band"))
