"""Queries that train models on archived events. Metrics are logged and stored as JSON."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from classpulse.models import (
    ability,
    mastery,
    predictions,
    segments,
    suggestions,
    topic_flow,
)
from classpulse.models.holdout import EvaluationResult
from classpulse.session import new_scratch_path
from classpulse.sources.datasets import load
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import Table

log = logging.getLogger(__name__)


def _reported(name: str, result: EvaluationResult) -> DataFrame:
    spark = result.predictions.sparkSession
    metrics_dir = AtomicFolder(spark, new_scratch_path(spark, name))
    metrics_dir.write_text("quality.json", json.dumps(result.quality))
    log.info("Quality of %s, also in %s: %s", name, metrics_dir.path, result.quality)
    return result.predictions


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit learner ability and topic difficulty ratings, giving more credit for harder topics."""
    return ability.fit_ratings(load(spark, data_dir, "activity_events"))


def topic_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topics by their centrality in the graph of learner transitions between topics."""
    return topic_flow.compute_topic_flow(load(spark, data_dir, "activity_events"))


def topic_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mastery probability per learner and topic by knowledge tracing over all quizzes."""
    return mastery.topic_mastery(load(spark, data_dir, "activity_events"))


def predict_low_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of accuracy below 40% per student and active day in the last week."""
    return _reported(
        "low-days",
        predictions.predict_low_focus_days(load(spark, data_dir, "focus_events")),
    )


def predict_quiz_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a correct answer for each quiz in the last week."""
    events = load(spark, data_dir, "activity_events")
    return _reported("quiz-outcomes", predictions.predict_quiz_outcomes(events))


def predict_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of no activity in the last week for each learner seen before it."""
    return _reported(
        "dropouts",
        predictions.predict_dropouts(load(spark, data_dir, "activity_events")),
    )


def forecast_section_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each section's daily accuracy in the last week from earlier data."""
    events = load(spark, data_dir, "focus_events")
    return _reported("section-forecast", predictions.forecast_section_accuracy(events))


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to five segments by accuracy, engagement and attendance; store segment means."""
    students = segments.student_segments(load(spark, data_dir, "focus_events"))
    profiles = Table(spark, new_scratch_path(spark, "segment-profiles"))
    profiles.replace(segments.summarize_segments(students))
    log.info("The segments' sizes and mean measures are in %s", profiles.path)
    return students


def suggest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new topics per learner based on peer activity before the last week."""
    events = load(spark, data_dir, "activity_events")
    return _reported("topic-suggestions", suggestions.recommend_topics(events))
