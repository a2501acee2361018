"""Historical analysis of stored results: risk episodes, recoveries, transitions and digests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids, scores
from classpulse.functions.times import MICROS_PER_SECOND, utc_day
from classpulse.operators.frames import union
from classpulse.operators.insights import (
    STORED_ORDER,
    get_latest_per_period,
    filter_by_type,
)
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.rules import FOCUS_RULES, LEARNING_RULES, FocusRules, LearningRules


def risk_episodes(insights: DataFrame) -> DataFrame:
    """Find runs of consecutive at-risk results per student, with start, lowest score and recovery.

    This is a gaps-and-islands query: at-risk rows are grouped by the next row that isn't at risk.
    """
    results = filter_by_type(insights, schemas.STUDENT, "user_id").selectExpr(
        "user_id", *STORED_ORDER, "focus_score", "is_at_risk"
    )
    descending_window = SkewAwareWindow(
        results, ["user_id"], [F.desc(name) for name in STORED_ORDER]
    )
    recovery_struct = F.expr("IF(is_at_risk, NULL, struct(created_at, insight_id))")
    return (
        descending_window.fold_earlier("min", recovery=recovery_struct)
        .filter("is_at_risk")
        .groupBy("user_id", "recovery")
        .agg(
            F.expr(
                "min(struct(created_at, insight_id)).insight_id AS first_insight_id"
            ),
            F.expr("min(created_at) AS started_at"),
            F.expr("max(created_at) AS last_flagged_at"),
            F.expr("count(*) AS flagged_rows"),
            F.expr("min(focus_score) AS lowest_score"),
        )
        .withColumn("recovered_at", F.col("recovery.created_at"))
        .drop("recovery")
    )


def compute_alert_recovery(
    insights: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Match each mentor alert to its section's next healthy result, with no time limit.

    This is a forward as-of join: alerts and healthy results are unioned and sorted newest first.
    """
    alerts = filter_by_type(insights, schemas.MENTOR_ALERT).selectExpr(
        "true AS is_alert", "section", *STORED_ORDER, "mentor_id", "severity"
    )
    healthy_results = (
        filter_by_type(insights, schemas.SECTION, "section_id")
        .filter(
            f"focus_index >= {rules.concern_index}D AND trend IS DISTINCT FROM 'DECLINING'"
        )
        .selectExpr(
            "false AS is_alert", "section_id AS section", *STORED_ORDER, "focus_index"
        )
    )
    # Sort alerts first on ties, so a result with the same timestamp doesn't count as a recovery.
    sort_order = [F.desc("created_at"), F.desc("is_alert"), F.desc("insight_id")]
    recovery_struct = F.expr(
        "IF(is_alert, NULL, struct(created_at, insight_id, focus_index))"
    )
    elapsed_micros_sql = "unix_micros(recovery.created_at) - unix_micros(created_at)"
    return (
        SkewAwareWindow(union(alerts, healthy_results), ["section"], sort_order)
        .fold_earlier("min", recovery=recovery_struct)
        .filter("is_alert")
        .selectExpr(
            "insight_id",
            "mentor_id",
            "section",
            "severity",
            "recovery.created_at AS recovered_at",
            "recovery.focus_index AS recovered_index",
            f"({elapsed_micros_sql}) / {MICROS_PER_SECOND} AS seconds_to_recover",
        )
    )


def build_mentor_digest(insights: DataFrame) -> DataFrame:
    """Summarize alerts per mentor and day: counts, worst section and alerted sections' at-risk students."""
    day = utc_day("created_at").alias("day")
    alert_counts = (
        filter_by_type(insights, schemas.MENTOR_ALERT, "mentor_id")
        .groupBy("mentor_id", day, "section")
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr("count_if(severity = 'CRITICAL') AS critical"),
        )
    )
    # Each student belongs to one section, so per-section distinct counts can be summed per mentor.
    at_risk_counts = (
        filter_by_type(insights, schemas.STUDENT)
        .filter("is_at_risk")
        .groupBy(day, ids.student_section().alias("section"))
        .agg(F.expr("count(DISTINCT user_id) AS students"))
    )
    severity_order_sql = (
        "IF(section IS NULL, NULL, struct(-critical, -alerts, section))"
    )
    return (
        alert_counts.join(at_risk_counts, ["day", "section"], "left")
        .groupBy("mentor_id", "day")
        .agg(
            F.expr("sum(alerts) AS alerts"),
            F.expr("sum(critical) AS critical"),
            F.expr("count(section) AS sections"),
            F.expr(f"min_by(section, {severity_order_sql}) AS worst_section"),
            F.expr("coalesce(sum(students), 0) AS at_risk_students"),
        )
    )


def count_status_transitions(
    insights: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Count student focus status transitions per department, including self-transitions.

    Only a student's latest result per window is used, which also bounds the rows per student.
    """
    results = (
        filter_by_type(insights, schemas.STUDENT, "user_id")
        .filter(F.col("status").isin(*scores.STATUSES))
        .selectExpr("user_id", *STORED_ORDER, "status AS to_status")
    )
    previous_status = F.lag("to_status").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("department", "from_status")
    )
    return (
        get_latest_per_period(results, "user_id", rules.window_seconds)
        .withColumn("from_status", previous_status)
        .filter("from_status IS NOT NULL")
        .groupBy(
            ids.student_department().alias("department"), "from_status", "to_status"
        )
        .agg(F.expr("count(*) AS transitions"))
        .withColumn("share", F.col("transitions") / outgoing_total)
    )


def compute_recommendation_outcomes(
    insights: DataFrame, rules: LearningRules = LEARNING_RULES
) -> DataFrame:
    """Compute the mean change in accuracy and engagement per pair of consecutive recommendations.

    Only a learner's latest summary per window is used, which also bounds the rows per learner.
    """
    summaries = (
        filter_by_type(insights, schemas.SUMMARY, "user_id")
        .filter("accuracy IS NOT NULL AND engagement_score IS NOT NULL")
        .selectExpr("user_id", *STORED_ORDER, "accuracy", "double(engagement_score)")
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    lead_columns = ("code", "accuracy", "engagement_score")
    return (
        get_latest_per_period(summaries, "user_id", rules.summary_seconds)
        .withColumn("code", scores.recommendation_code(rules))
        .withColumns(
            {f"next_{name}": F.lead(name).over(user_window) for name in lead_columns}
        )
        .fillna({"next_code": "NONE"})
        .groupBy("code", "next_code")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count(DISTINCT user_id) AS learners"),
            F.expr("avg(next_accuracy - accuracy) AS accuracy_change"),
            F.expr(
                "avg(next_engagement_score - engagement_score) AS engagement_change"
            ),
        )
    )
