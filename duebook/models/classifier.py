"""Shared logistic regression utilities for the risk models: training, scoring, evaluation and persistence."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from duebook.sources.tables import replace_table

logger = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"

# Precision of the Gaussian prior on each coefficient. The regularization weakens as the training set grows.
_PRIOR_PRECISION = 10.0


def assign_time_split(
    event_time: Column, test_from: Column, score_from: Column
) -> Column:
    """Assign the train, test or score fold by time, so that models are always evaluated out of time."""
    return (
        when(event_time < test_from, TRAIN)
        .when(event_time < score_from, TEST)
        .otherwise(SCORE)
    )


def fit_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> PipelineModel:
    """Fit a regularized logistic regression on the boolean ``label_col``, ignoring unlabelled rows.

    Features must be non-null, roughly unit scale, and have 0 as their neutral value. One all-zero pseudo-observation
    of weight 0.5 is added per class, so the fit succeeds even on empty or single-class input.
    """
    labelled = examples.filter(isnotnull(label_col)).select(
        *[col(name).cast("double") for name in feature_cols],
        col(label_col).cast("double").alias("label"),
        (col(weight_col) if weight_col else lit(1.0)).alias("weight"),
    )
    pseudo_observations = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0).alias(name) for name in feature_cols],
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
    )
    train_df = labelled.unionByName(pseudo_observations)
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    # Iteratively reweighted least squares (IRLS) converges in a few passes over the data; gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / total_weight,
        tol=1e-3,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            regression,
        ]
    ).fit(train_df)


def with_probability(
    df: DataFrame, model: PipelineModel, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))


def save_model(
    model: PipelineModel,
    test_predictions: DataFrame,
    label_col: str,
    folder: str,
    name: str,
) -> None:
    """Save the model as ``<name>`` and write its test metrics to the table ``<name>_metrics``.

    The AUC is null unless the test set contains both classes.
    """
    model.write().overwrite().save(f"{folder}/{name}")
    labelled = test_predictions.filter(isnotnull(label_col)).select(
        col(label_col).cast("double").alias("label"), "probability"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = (
        evaluator.evaluate(labelled)
        if labelled.select("label").distinct().count() == 2
        else None
    )
    logger.info("%s: test AUC %s", name, auc)
    metrics = labelled.agg(
        count("*").alias("test_rows"),
        lit(auc).cast("double").alias("test_auc"),
        avg("label").alias("observed_rate"),
        avg("probability").alias("mean_probability"),
        avg(F.pow(col("probability") - col("label"), 2)).alias("brier_score"),
    )
    replace_table(metrics, folder, f"{name}_metrics")
