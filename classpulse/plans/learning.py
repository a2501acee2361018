"""Batch queries over archived learning activity."""

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import learning, learning_reports, sketches
from classpulse.plans.columns import LEARNING_RESULT_COLUMNS
from classpulse.sources.datasets import load


def _load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "activity_events")


def learning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quiz accuracy, study time, engagement and weak topic per learner and 5-minute window."""
    return learning.summaries(_load_activity(spark, data_dir))


def low_engagement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 2-minute sliding windows in which a learner has exactly one event."""
    return learning.low_engagement_alerts(_load_activity(spark, data_dir))


def learning_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine learning summaries and low-engagement alerts without storing them."""
    return learning.compute_learning_insights(
        _load_activity(spark, data_dir)
    ).selectExpr(*LEARNING_RESULT_COLUMNS)


def weakest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learner's three weakest quiz topics and compare them with overall performance."""
    return learning_reports.find_weakest_topics(_load_activity(spark, data_dir))


def topic_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learner count, quiz accuracy and study time per topic and week."""
    return learning_reports.aggregate_topics_weekly(_load_activity(spark, data_dir))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity on inactivity gaps of over 30 minutes and summarize each session."""
    return learning_reports.sessionize_activity(_load_activity(spark, data_dir))


def learner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new learners in each later week."""
    return learning_reports.compute_cohort_retention(_load_activity(spark, data_dir))


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were never active or have been inactive for more than a week."""
    accounts = load(spark, data_dir, "accounts")
    return learning_reports.find_inactive_accounts(
        accounts, _load_activity(spark, data_dir)
    )


def approx_rolling_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active learner counts for each day."""
    return sketches.estimate_rolling_learners(_load_activity(spark, data_dir))
