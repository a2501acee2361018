"""Batch queries over the insight table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from classpulse import schemas
from classpulse.operators import (
    audits,
    dashboard,
    insights,
    learning,
    lookups,
    outcomes,
    sketches,
)
from classpulse.operators.frames import get_max_timestamp, union
from classpulse.operators.results import flatten_results
from classpulse.session import new_scratch_path
from classpulse.sources.datasets import load
from classpulse.sources.tables import overwrite_and_read

_EXAMPLE_LOOKUPS = (
    ("department", "AERO"),
    ("mentor", "mentor_ROBO_1_LAB"),
    ("section", "AERO-2-A"),
    ("user", "66d3a1c07e5b94f2ff000000"),
    ("recommendation", "66d3a1c07e5b94f2ff000000"),
    ("recommendation", "nobody"),
)
_LOOKUP_COLUMNS = (
    """route lookup_id rank insight_id created_at type user_id section_id mentor_id
    accuracy focus_score focus_index status trend is_at_risk section severity message
    engagement_score weak_topic alert recommendation""".split()
)


def _load_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "insights")


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global KPIs: active students, overall focus index and recent at-risk results."""
    return insights.compute_global_kpis(_load_insights(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global KPIs as of the end of each minute that has a result."""
    return insights.compute_kpi_history(_load_insights(spark, data_dir))


def scan_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical mentor alerts from the last seven days of data."""
    insights_df = _load_insights(spark, data_dir)
    latest_ts = get_max_timestamp(insights_df, "created_at")
    filters = {"type": schemas.MENTOR_ALERT, "severity": "CRITICAL"}
    alerts = insights.scan(
        insights_df, filters, since=latest_ts and latest_ts - timedelta(days=7)
    )
    return alerts.selectExpr(
        "insight_id", "created_at", "mentor_id", "section", "message"
    )


def latest_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest focus result for each student."""
    return dashboard.latest_students(_load_insights(spark, data_dir))


def latest_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each section."""
    return flatten_results(
        dashboard.get_latest_sections(_load_insights(spark, data_dir))
    )


def latest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each department, including those not on the dashboard."""
    return dashboard.get_latest_departments(_load_insights(spark, data_dir))


def latest_user_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest result of any type, as shown on their personal page."""
    return dashboard.get_latest_user_insights(_load_insights(spark, data_dir))


def recent_section_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent section results for each department."""
    return dashboard.recent_section_insights(_load_insights(spark, data_dir))


def section_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's students with their latest results, ranked by focus score."""
    return dashboard.section_rosters(_load_insights(spark, data_dir))


def in_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match students to sections by ID prefix, which can include students of other sections."""
    return dashboard.match_students_by_prefix(_load_insights(spark, data_dir))


def section_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each section, arranged by department."""
    return flatten_results(
        dashboard.build_section_heatmap(_load_insights(spark, data_dir))
    )


def mentor_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts for each mentor."""
    return dashboard.mentor_alert_history(_load_insights(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent mentor alerts across the college."""
    return dashboard.recent_alerts(_load_insights(spark, data_dir)).selectExpr(
        "rank",
        "insight_id",
        "created_at",
        "mentor_id",
        "section",
        "severity",
        "message",
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five students by latest focus score."""
    return dashboard.build_leaderboard(_load_insights(spark, data_dir))


def top_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top department by latest focus index."""
    return dashboard.get_top_department(_load_insights(spark, data_dir))


def department_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest focus index for each department listed on the dashboard."""
    departments = load(spark, data_dir, "departments")
    return dashboard.build_department_overview(
        departments, _load_insights(spark, data_dir)
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a study recommendation for each account from its latest learning summary."""
    recs_df = learning.build_recommendations(
        load(spark, data_dir, "accounts"), _load_insights(spark, data_dir)
    )
    return recs_df.selectExpr("user_id", "insight_id", "code", "recommendation")


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between recommendations and the changes in accuracy and engagement."""
    return outcomes.compute_recommendation_outcomes(_load_insights(spark, data_dir))


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's runs of at-risk results, with start, minimum score and recovery time."""
    return outcomes.risk_episodes(_load_insights(spark, data_dir))


def alert_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each mentor alert to its section's recovery."""
    return outcomes.compute_alert_recovery(_load_insights(spark, data_dir))


def mentor_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts, worst section and at-risk students per alerted mentor and day."""
    return outcomes.build_mentor_digest(_load_insights(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student transitions between high, medium and low focus per department."""
    return outcomes.count_status_transitions(_load_insights(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active students by department and day, and in total, from stored sketches."""
    daily_sketches = sketches.build_student_sketches(_load_insights(spark, data_dir))
    return sketches.estimate_active_students(
        overwrite_and_read(daily_sketches, new_scratch_path(spark, "student-sketches"))
    )


def insight_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six example point lookups that together cover every route, and union the results."""
    insights_df = _load_insights(spark, data_dir)
    results = (
        lookups.look_up(insights_df, route, lookup_id)
        for route, lookup_id in _EXAMPLE_LOOKUPS
    )
    return union(*results).select(*_LOOKUP_COLUMNS)


def lost_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing results and mentor alerts that other stored results imply should exist."""
    return audits.find_missing_results(_load_insights(spark, data_dir))
