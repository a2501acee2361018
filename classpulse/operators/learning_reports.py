"""Reports over the full history of learning activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions import scores
from classpulse.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    period_number,
    interval_seconds,
    utc_week,
)
from classpulse.operators.frames import salted_join, top_n_per_key
from classpulse.operators.learning import (
    COUNT_COLUMNS,
    to_activity_counts,
    count_aggregates,
    select_quiz_results,
)
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.rules import LEARNING_RULES, LearningRules

SESSION_GAP_SECONDS = 1800


def find_weakest_topics(
    events: DataFrame, max_topics: int = 3, min_quizzes: int = 3
) -> DataFrame:
    """Rank each learner's weakest topics below 50% accuracy, with each topic's overall accuracy."""
    per_learner = (
        select_quiz_results(events)
        .filter("topic IS NOT NULL")
        .groupBy("user_id", "topic")
        .agg(F.expr("count(*) AS quizzes"), F.expr("count_if(is_correct) AS correct"))
    )
    per_topic = per_learner.groupBy("topic").agg(
        F.expr("sum(correct) / sum(quizzes) * 100 AS topic_accuracy")
    )
    weak_topics = per_learner.filter(
        f"quizzes >= {min_quizzes} AND correct * 2 < quizzes"
    )
    rank_order = [F.expr("correct / quizzes"), F.desc("quizzes"), "topic"]
    weakest_topics = top_n_per_key(weak_topics, ["user_id"], rank_order, max_topics)
    return (
        salted_join(weakest_topics, per_topic, ["topic"], "user_id")
        .withColumn("accuracy", scores.quiz_accuracy())
        .selectExpr("user_id", "rank", "topic", "quizzes", "accuracy", "topic_accuracy")
    )


def aggregate_topics_weekly(
    events: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Compute weekly distinct learners, accuracy and study time per topic.

    Null topics are forward-filled within the same learner and summary window, defaulting to the
    empty string.
    """
    counts = to_activity_counts(events).drop("last_named")
    counts = counts.withColumn("period", period_number("ts", rules.summary_seconds))
    period_window = SkewAwareWindow(
        counts, ["user_id", "period"], ["ts", "seq"], merge_copies=True
    )
    topic_struct = F.expr("IF(topic IS NULL, NULL, struct(ts, seq, topic))")
    return (
        period_window.fold_earlier("max", last_named=topic_struct)
        .groupBy(
            F.expr("coalesce(topic, last_named.topic, '') AS topic"),
            utc_week("ts").alias("week_start"),
        )
        .agg(
            F.expr("count(DISTINCT user_id) AS learners"),
            *(F.expr(f"sum({name} * copies) AS {name}") for name in COUNT_COLUMNS),
        )
        .withColumn("accuracy", scores.quiz_accuracy())
        .select(
            "topic",
            "week_start",
            "events",
            "learners",
            "quizzes",
            "accuracy",
            "time_spent",
        )
    )


def sessionize_activity(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    rules: LearningRules = LEARNING_RULES,
) -> DataFrame:
    """Summarize each learner's sessions, splitting on inactivity longer than `gap_seconds`.

    Events in the same time bucket of `gap_seconds` always share a session. They are therefore
    pre-aggregated, so only one row per learner and bucket has to be sorted.
    """
    counts = to_activity_counts(events).withColumn(
        "period", period_number("ts", gap_seconds)
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_same_session = F.col("first_at") <= F.lag("last_at").over(
        user_window
    ) + interval_seconds(gap_seconds)
    periods = (
        counts.groupBy("user_id", "period")
        .agg(F.expr("min(ts) AS first_at"), F.expr("max(ts) AS last_at"))
        .withColumn(
            "opened_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("started_at", F.max("opened_at").over(user_window))
    )
    metric_columns = ("events", "quizzes", "correct", "time_spent", "topics")
    return (
        counts.groupBy("user_id", "period", "topic")
        .agg(*count_aggregates())
        .join(periods, ["user_id", "period"])
        .groupBy("user_id", "started_at")
        .agg(
            F.expr("max(last_at) AS ended_at"),
            F.expr("count(DISTINCT topic) AS topics"),
            *count_aggregates(),
        )
        .selectExpr("user_id", "started_at", "ended_at", *metric_columns)
        .withColumn("engagement_score", scores.engagement_score(rules))
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort, including weeks with no activity."""
    # The per-learner sets and per-cohort maps are bounded by the number of calendar weeks.
    active_counts = (
        events.filter("user_id IS NOT NULL")
        .select("user_id", utc_week("ts").alias("week"))
        .distinct()
        .groupBy("user_id")
        .agg(F.expr("collect_set(week) AS weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy("cohort_week", "week")
        .count()
    )
    return (
        active_counts.groupBy("cohort_week")
        .agg(F.expr("map_from_entries(collect_list(struct(week, count))) AS by_week"))
        .withColumn("last_week", active_counts.agg(F.max("week")).scalar())
        .withColumn("weeks", F.expr("sequence(cohort_week, last_week, INTERVAL 7 DAY)"))
        .selectExpr("*", "posexplode(weeks) AS (weeks_later, week)")
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "by_week[cohort_week] AS cohort_size",
            "coalesce(by_week[week], 0) AS active",
        )
        .withColumn("retention", F.expr("active / cohort_size"))
    )


def find_inactive_accounts(
    accounts: DataFrame, events: DataFrame, days: int = 7
) -> DataFrame:
    """Return accounts with no activity at all, or none within `days` days of the latest event."""
    last_activity = (
        to_activity_counts(events)
        .groupBy("user_id")
        .agg(
            F.expr("max(ts) AS last_seen"),
            F.expr("max(last_named).topic AS last_topic"),
        )
    )
    max_event_ts = events.agg(F.max("ts")).scalar()
    micros_per_day = DAY_SECONDS * MICROS_PER_SECOND
    return (
        accounts.join(last_activity, "user_id", "left")
        .withColumn("away", F.unix_micros(max_event_ts) - F.unix_micros("last_seen"))
        .filter(f"last_seen IS NULL OR away > {days * micros_per_day}")
        .selectExpr(
            "user_id",
            "username",
            "coalesce(points, 0) AS points",
            "IF(last_seen IS NULL, 'never', 'lapsed') AS state",
            "last_seen",
            f"CAST(away div {micros_per_day} AS int) AS days_away",
            "last_topic",
        )
    )
