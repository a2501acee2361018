"""Evaluate models on the archive's last week, which is held out from training."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.operators.frames import EPOCH, get_max_timestamp

HOLDOUT_DAYS = 7

_REGULARISATION = 1e-3


class EvaluationResult(NamedTuple):
    """A model's predictions and evaluation metrics for the holdout week."""

    predictions: DataFrame
    quality: dict[str, float | None]


class Classifier(NamedTuple):
    """A fitted model's probability expression and the positive rate of its training data."""

    probability: Column
    base_rate: float


def holdout_start(events: DataFrame) -> date:
    """Return the start of the seven-day holdout period ending on the last event's UTC date."""
    return (get_max_timestamp(events, "ts") or EPOCH).date() - timedelta(
        days=HOLDOUT_DAYS - 1
    )


def log_odds(correct: Column, total: Column) -> Column:
    """Return the Laplace-smoothed log odds of a correct answer, or 0 if there is no history."""
    return F.zeroifnull(F.log((correct + 1) / (total - correct + 1)))


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Classifier:
    """Fit a logistic regression, using the `weight` column as sample weights if present.

    Returns a constant model if the training data is empty or contains only one class.
    """
    weight_sql = "weight" if "weight" in train_df.columns else "1 AS weight"
    train_df = train_df.selectExpr(
        *feature_cols, f"double({label_col}) AS label", weight_sql
    )
    total, positives = train_df.selectExpr("sum(weight)", "sum(weight * label)").first()
    if not total:
        return Classifier(F.lit(0.5), 0.5)
    if positives in (0, total):
        return Classifier(F.lit((positives + 1) / (total + 2)), positives / total)
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        regParam=_REGULARISATION, weightCol="weight", tol=1e-4
    ).fit(vectors)
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients)
    )
    return Classifier(
        1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), positives / total
    )


def evaluate(
    model: Classifier, holdout_df: DataFrame, label_col: str, *passthrough_cols: str
) -> EvaluationResult:
    """Score the holdout set and compare the model with a baseline that predicts the base rate."""
    predictions = holdout_df.select(
        *passthrough_cols, label_col, model.probability.alias("probability")
    )
    outcomes = predictions.selectExpr(f"double({label_col}) AS label", "probability")
    metrics = outcomes.selectExpr(
        "count(*) AS predictions",
        "count_if(label = 1) AS positives",
        "avg(power(label - probability, 2)) AS squared_error",
        f"avg(power(label - {model.base_rate}D, 2)) AS baseline_squared_error",
    ).first()
    roc_auc = None
    if 0 < metrics.positives < metrics.predictions:
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(outcomes)
    return EvaluationResult(
        predictions, {**metrics.asDict(), "area_under_roc": roc_auc}
    )
