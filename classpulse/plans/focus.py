"""Batch queries over archived answer events."""

from pyspark.sql import DataFrame, SparkSession

from classpulse import schemas
from classpulse.operators import audits, focus, focus_reports, sketches
from classpulse.operators.results import flatten_results
from classpulse.plans.columns import FOCUS_RESULT_COLUMNS
from classpulse.session import new_scratch_path
from classpulse.sources.datasets import load
from classpulse.sources.tables import overwrite_and_read


def _load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "focus_events")


def student_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, focus score and status per student and 10-second window."""
    return focus.aggregate_student_windows(
        focus.to_windowed_answer_counts(_load_answers(spark, data_dir))
    )


def section_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus index, answer distribution and mentor per section and 10-second window."""
    sections = focus.aggregate_section_windows(
        focus.to_windowed_answer_counts(_load_answers(spark, data_dir))
    )
    return flatten_results(sections.drop("year", "section"))


def department_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of correct answers per department and 10-second window."""
    return focus.aggregate_department_windows(
        focus.to_windowed_answer_counts(_load_answers(spark, data_dir))
    )


def student_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute focus, trend and the at-risk flag per student and window."""
    students = focus.compute_student_trends(_load_answers(spark, data_dir))
    return students.drop("events", "low_streak", "previous_streak")


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk student windows with the running length of the low-accuracy streak."""
    at_risk = focus.compute_student_trends(_load_answers(spark, data_dir)).filter(
        "is_at_risk"
    )
    return at_risk.selectExpr(
        "user_id", *schemas.WINDOW, "accuracy", "focus_score", "low_streak"
    )


def section_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute focus, trend and reasons for concern per section and window."""
    sections = focus.compute_section_trends(_load_answers(spark, data_dir))
    return flatten_results(sections.drop("year", "section", "events"))


def mentor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mentor alert for each window in which a section's focus is low or falling."""
    return focus.build_mentor_alerts(
        focus.compute_section_trends(_load_answers(spark, data_dir))
    ).selectExpr(
        "department", "section_id", *schemas.WINDOW, "mentor_id", "severity", "message"
    )


def focus_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine student, section and department results and mentor alerts without storing them."""
    results = focus.compute_focus_insights(_load_answers(spark, data_dir))
    return flatten_results(results.selectExpr(*FOCUS_RESULT_COLUMNS, "section"))


def focus_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily focus to the section, year, department and college levels."""
    return focus_reports.compute_daily_rollup(_load_answers(spark, data_dir))


def section_student_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students with high, medium and low accuracy per section and window."""
    return focus_reports.compute_student_distribution(_load_answers(spark, data_dir))


def student_weekly_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's weekly score, section rank and change from their last active week."""
    return focus_reports.rank_students_weekly(_load_answers(spark, data_dir))


def risk_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and students flagged by each of 20 variants of the at-risk rule."""
    return focus_reports.sweep_risk_rules(_load_answers(spark, data_dir))


def mentor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of mentor assignment periods per section."""
    periods = focus_reports.build_mentor_history(_load_answers(spark, data_dir))
    return overwrite_and_read(periods, new_scratch_path(spark, "mentor-history"))


def smoothed_student_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the focus score and its exponential moving average per student and window."""
    return focus_reports.smooth_focus_scores(_load_answers(spark, data_dir))


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose answers have a missing class or one inconsistent with their user ID."""
    return audits.find_hierarchy_violations(_load_answers(spark, data_dir))


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate answer time quantiles by department, year and correctness."""
    return sketches.estimate_time_quantiles(_load_answers(spark, data_dir))


def approx_heavy_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter logins whose share of a week's answers skews their class's results."""
    return sketches.find_heavy_hitter_logins(_load_answers(spark, data_dir))
