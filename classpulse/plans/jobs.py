"""Queries that run a batch job or a pipeline of jobs and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from classpulse.jobs import backfill, chains, intake, late_merge, upkeep
from classpulse.jobs.retention import Retention
from classpulse.operators.results import flatten_results
from classpulse.plans.columns import (
    FOCUS_RESULT_COLUMNS,
    LEARNING_RESULT_COLUMNS,
    combine_request_outcomes,
)
from classpulse.session import checkpoint_frame, new_scratch_path
from classpulse.sources.datasets import get_dataset, load
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import Table
from classpulse.sources.topics import FolderTopic


def activity_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and publish activity requests; return each request's outcome and event."""
    scratch_dir = new_scratch_path(spark, "activity-intake")
    topic = FolderTopic(f"{scratch_dir}/activity")
    quarantine_path = f"{scratch_dir}/quarantine"
    intake.publish_activity(
        load(spark, data_dir, "activity_requests"), topic, quarantine_path
    )
    return combine_request_outcomes(
        topic.read(spark), Table(spark, quarantine_path).read()
    ).drop("ts")


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard views as one snapshot and return its front page."""
    insights = load(spark, data_dir, "insights")
    departments = load(spark, data_dir, "departments")
    snapshots = upkeep.refresh_dashboard_snapshot(
        insights, departments, new_scratch_path(spark, "dashboard")
    )
    return snapshots.read("front_page")


def focus_job_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an insight table with focus results from the full answer archive."""
    table = InsightTable(spark, new_scratch_path(spark, "focus-backfill"))
    backfill.backfill_focus(load(spark, data_dir, "focus_events"), table)
    return flatten_results(
        table.read().selectExpr(*FOCUS_RESULT_COLUMNS, "section", "created_at")
    )


def learning_job_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an insight table with summaries and alerts from the full activity archive."""
    scratch_dir = new_scratch_path(spark, "learning-backfill")
    table = InsightTable(spark, f"{scratch_dir}/insights")
    events = load(spark, data_dir, "activity_events")
    backfill.backfill_learning(events, table, f"{scratch_dir}/quarantine")
    return table.read().selectExpr(*LEARNING_RESULT_COLUMNS, "created_at")


def late_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store results for on-time answers, merge in late arrivals and return the changed rows."""
    events = load(spark, data_dir, "focus_events")
    late_events = checkpoint_frame(late_merge.find_late_answers(events))
    results = late_merge.StudentResults(
        spark, new_scratch_path(spark, "student-results")
    )
    results.load(events.join(late_events, "seq", "anti"))
    return results.merge_late(late_events, events).drop(
        "old_accuracy", "old_status", "old_trend"
    )


def insight_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the insights without redelivered duplicates; return each row with its copy count."""
    insights = load(spark, data_dir, "insights")
    table = upkeep.compact_insights(
        insights, new_scratch_path(spark, "compacted-insights")
    )
    return table.read().selectExpr("insight_id", "type", "created_at", "copies")


def insight_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up insights older than a week into daily totals; report retained and expired data."""
    scratch_dir = new_scratch_path(spark, "retention")
    retention = Retention(spark, f"{scratch_dir}/kept", f"{scratch_dir}/totals")
    retention.apply(load(spark, data_dir, "insights"))
    return retention.report()


def focus_messages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw answers through the focus and store jobs and return the global KPIs."""
    source = get_dataset(data_dir, "focus_messages")
    return chains.run_focus_pipeline(
        spark, source, new_scratch_path(spark, "focus-chain")
    )


def requests_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and summarize activity requests, then return each account's recommendation."""
    recs_df = chains.run_learning_pipeline(
        load(spark, data_dir, "activity_requests"),
        load(spark, data_dir, "accounts"),
        new_scratch_path(spark, "learning-chain"),
    )
    output_columns = (
        "accuracy",
        "engagement_score",
        "weak_topic",
        "code",
        "recommendation",
    )
    return recs_df.selectExpr("user_id", "created_at AS window_end", *output_columns)
