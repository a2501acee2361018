"""Learning summaries, low-engagement alerts and recommendations.

All aggregations support map-side partial aggregation. Everything except the recommendations
also runs unchanged on a watermarked stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import scores
from classpulse.functions.times import WINDOW_BOUNDS, event_window, interval_seconds
from classpulse.operators.frames import union
from classpulse.operators.insights import get_latest_per_key
from classpulse.operators.results import to_results
from classpulse.rules import LEARNING_RULES, LearningRules

COUNT_COLUMNS = ("events", "quizzes", "correct", "time_spent")


def to_activity_counts(events: DataFrame) -> DataFrame:
    """Map each event with a non-null user_id to a row of counts for aggregation.

    is_correct applies only to quiz results and duration only to time_spent events. The topic
    can come from any event type.
    """
    return events.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "ts",
        "seq",
        "topic",
        "1L AS events",
        "IF(event_type = 'quiz_result', 1L, 0L) AS quizzes",
        "IF(event_type = 'quiz_result' AND is_correct, 1L, 0L) AS correct",
        "IF(event_type = 'time_spent', coalesce(duration, 0L), 0L) AS time_spent",
        "IF(topic IS NULL, NULL, struct(ts, seq, topic)) AS last_named",
    )


def select_quiz_results(events: DataFrame) -> DataFrame:
    """Return quiz results with a non-null user_id, treating a null is_correct as false."""
    return events.filter(
        "event_type = 'quiz_result' AND user_id IS NOT NULL"
    ).selectExpr(
        "seq", "ts", "user_id", "topic", "coalesce(is_correct, false) AS is_correct"
    )


def count_aggregates() -> list[Column]:
    """Return a sum expression for each activity count column."""
    return [F.expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]


def add_up(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum activity counts by key, keeping the latest non-null topic."""
    return tallies.groupBy(*keys).agg(
        *count_aggregates(), F.expr("max(last_named) AS last_named")
    )


def aggregate_learner_windows(
    events: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Aggregate activity counts by learner and summary `window`."""
    return add_up(
        to_activity_counts(events), "user_id", event_window(rules.summary_seconds)
    )


def with_summary_metrics(
    totals: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Add accuracy (as a percentage), engagement_score and weak_topic to aggregated counts."""
    return totals.withColumns(
        {
            "accuracy": F.round(scores.quiz_accuracy(), 2),
            "engagement_score": scores.engagement_score(rules),
            "weak_topic": scores.weak_topic(rules),
        }
    )


def summaries(events: DataFrame, rules: LearningRules = LEARNING_RULES) -> DataFrame:
    """Compute quiz accuracy, study time, engagement score and weak topic per learner and window."""
    return with_summary_metrics(
        aggregate_learner_windows(events, rules), rules
    ).selectExpr(
        "user_id",
        *WINDOW_BOUNDS,
        "accuracy",
        "time_spent",
        "engagement_score",
        "weak_topic",
    )


def activity_counts(
    events: DataFrame, length: int, slide: int | None = None
) -> DataFrame:
    """Count `events` per non-null user_id and window. Empty windows produce no row."""
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", event_window(length, slide))
        .agg(F.expr("count(*) AS events"))
        .selectExpr("user_id", *WINDOW_BOUNDS, "events")
    )


def low_engagement_alerts(
    events: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Alert on sliding windows where a learner has too few events. Empty windows don't alert."""
    alert_text = f"Low engagement detected in last {rules.alert_seconds / 60:g} mins"
    return (
        activity_counts(events, rules.alert_seconds, rules.alert_slide_seconds)
        .filter(f"events < {rules.min_events}")
        .selectExpr("user_id", *schemas.WINDOW, f"'{alert_text}' AS alert")
    )


def silences(events: DataFrame, length: int = 120) -> DataFrame:
    """Return one row for each time a learner is inactive for more than `length` seconds.

    Inactivity is detected as the end of a session window. On a stream, the watermark closes the
    session without requiring another event from that learner.
    """
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", F.session_window("ts", f"{length} seconds"))
        .agg(F.expr("max(ts) AS last_seen"))
        .select(
            "user_id",
            "last_seen",
            (F.col("last_seen") + interval_seconds(length)).alias("alert_at"),
        )
    )


def compute_learning_insights(
    events: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Return the union of summaries and low-engagement alerts, distinguished by `type`."""
    return union(
        to_results(summaries(events, rules), schemas.SUMMARY),
        to_results(low_engagement_alerts(events, rules), schemas.ENGAGEMENT_ALERT),
    )


def with_recommendation(
    df: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Add the recommendation `code` and text to summaries. A null created_at means no summary."""
    code = F.when(F.isnull("created_at"), "START").otherwise(
        scores.recommendation_code(rules)
    )
    with_code = df.withColumn("code", code)
    return with_code.withColumn("recommendation", scores.recommendation_text())


def build_recommendations(
    accounts: DataFrame, insights: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Return a recommendation for every account, with the latest stored summary it is based on."""
    latest_summaries = get_latest_per_key(
        insights,
        schemas.SUMMARY,
        "user_id",
        "accuracy",
        "engagement_score",
        "weak_topic",
    )
    return with_recommendation(
        accounts.select("user_id").join(latest_summaries, "user_id", "left"), rules
    )
