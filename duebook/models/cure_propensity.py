"""Cure propensity model: predicts which overdue loans will self-cure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    lit,
    log,
    log1p,
    zeroifnull,
)

from duebook.functions.delinquency import CURRENT
from duebook.functions.numbers import safe_divide
from duebook.models.classifier import (
    TEST,
    TRAIN,
    fit_classifier,
    assign_time_split,
    save_model,
    with_probability,
)
from duebook.operators.balances import get_month_end_transitions
from duebook.sources.scratch import materialize
from duebook.sources.tables import output_folder
from duebook.sources.warehouse import Source, Warehouse

# Spline knots, in days past due, at which the slope of the cure probability may change.
_SPLINE_KNOTS = (1, 3, 7, 15, 30, 60)


def cure_propensity_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    test_from: date = date(2018, 4, 1),
    score_from: date = date(2018, 7, 1),
) -> DataFrame:
    """Score each loan that is overdue at a month end with its probability of curing by the next month end.

    This lets collectors prioritize the loans that are unlikely to cure. The model is trained on month ends before
    ``test_from`` and tested on those from then until ``score_from``. ``cured`` is null if the loan has no snapshot at
    the next month end.
    """
    features = _build_features()
    overdue_loans = (
        get_month_end_transitions(Warehouse(spark, source)["loan_snapshots"])
        .withColumns(features)
        .filter(col("tier") > CURRENT)
        .select(
            "order_id",
            "snapshot_date",
            assign_time_split(
                col("snapshot_date"), lit(test_from), lit(score_from)
            ).alias("fold"),
            (col("next_tier") <= CURRENT).alias("cured"),
            *features,
        )
    )
    examples = materialize(overdue_loans)
    model = fit_classifier(
        examples.filter(col("fold") == TRAIN), list(features), "cured"
    )
    predictions = with_probability(examples, model).drop(*features)
    test_predictions = predictions.filter(col("fold") == TEST)
    save_model(
        model,
        test_predictions,
        "cured",
        output_folder(spark, output),
        "cure_propensity_model",
    )
    return predictions


def _build_features() -> dict[str, Column]:
    """Return the month-end loan features, using only the current and earlier month ends to avoid leakage."""
    loan_window = Window.partitionBy("order_id").orderBy("snapshot_date")
    preceding_window = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    is_overdue = col("tier") > CURRENT
    features = {
        **{
            f"dpd_beyond_{knot}": log(greatest("dpd", lit(knot)) / knot)
            for knot in _SPLINE_KNOTS
        },
        "overdue_last_month": lag(is_overdue).over(loan_window),
        "paid_since_last_month": lag("outstanding_cents").over(loan_window)
        > col("outstanding_cents"),
        "months_overdue": log1p(count_if(is_overdue).over(preceding_window)),
        "months_in_order": log1p(count_if(~is_overdue).over(preceding_window)),
        "share_repaid": 1
        - safe_divide(
            "outstanding_cents", greatest("principal_cents", "outstanding_cents")
        ),
    }
    return {name: zeroifnull(value.cast("double")) for name, value in features.items()}
