"""Queries that run a streaming job over all available input and return its output."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.operators.focus import (
    deduplicated_department_windows,
    aggregate_student_windows,
    to_windowed_answer_counts,
)
from classpulse.operators.frames import EPOCH, get_max_timestamp
from classpulse.operators.learning import low_engagement_alerts, silences, summaries
from classpulse.operators.results import decode, flatten_results
from classpulse.plans.columns import (
    FOCUS_RESULT_COLUMNS,
    LEARNING_RESULT_COLUMNS,
    combine_request_outcomes,
)
from classpulse.session import new_scratch_path
from classpulse.sources.datasets import Dataset, get_dataset, load
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import Table
from classpulse.sources.topics import FolderTopic, JsonLinesTopic
from classpulse.streaming import alerts, focus, intake, learning, replay, store, views
from classpulse.streaming.job import StreamJob, StreamSettings, run_until, window_job


def _unbounded_lateness_settings(scratch_dir: str) -> StreamSettings:
    """Return stream settings that never drop late rows."""
    return StreamSettings(f"{scratch_dir}/checkpoint", lateness_seconds=None)


def _run_to_topic(
    spark: SparkSession, job: Callable[..., StreamJob], source: Dataset
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, job.__name__)
    sink = JsonLinesTopic(f"{scratch_dir}/results.jsonl")
    job(
        spark,
        source,
        sink,
        f"{scratch_dir}/quarantine",
        _unbounded_lateness_settings(scratch_dir),
    ).finish()
    return decode(sink.read(spark))


def _run_to_table(
    spark: SparkSession,
    job: Callable[..., StreamJob],
    source: Dataset,
    **options: object,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, job.__name__)
    job(
        spark,
        source,
        f"{scratch_dir}/output",
        _unbounded_lateness_settings(scratch_dir),
        **options,
    ).finish()
    return Table(spark, f"{scratch_dir}/output").read()


def _run_window_job(
    spark: SparkSession, source: Dataset, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return _run_to_table(spark, window_job, source, operator=operator)


def _materialize_view(
    spark: SparkSession, kind: Callable[..., views.View], source: Dataset
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "view")
    view = kind(spark, f"{scratch_dir}/view")
    view.job(source, _unbounded_lateness_settings(scratch_dir)).catch_up()
    return view.read()


def focus_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw answers through the focus job and return all four published result types."""
    results = _run_to_topic(
        spark, focus.focus_job, get_dataset(data_dir, "focus_messages")
    ).withColumns(
        {
            "section_id": F.expr("coalesce(section_id, section)"),
            "is_at_risk": F.expr(
                f"IF(type = '{schemas.STUDENT}', is_at_risk IS TRUE, NULL)"
            ),
        }
    )
    reasons = F.expr(f"IF(type = '{schemas.SECTION}', reasons, NULL)")
    return flatten_results(results.selectExpr(*FOCUS_RESULT_COLUMNS)).withColumn(
        "reasons", reasons
    )


def learning_job_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw activity through the learning job; return the published summaries and alerts."""
    source = get_dataset(data_dir, "activity_messages")
    return _run_to_topic(spark, learning.learning_job, source).selectExpr(
        *LEARNING_RESULT_COLUMNS
    )


def focus_cutover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the answer archive, cut over to the raw stream and return results from both."""
    scratch_dir = new_scratch_path(spark, "focus-cutover")
    archive = load(spark, data_dir, "focus_events")
    source = get_dataset(data_dir, "focus_messages")
    table = InsightTable(spark, f"{scratch_dir}/insights")
    quarantine_path = f"{scratch_dir}/quarantine"
    job, cutover_ts = focus.cutover_job(
        archive,
        source,
        table,
        quarantine_path,
        _unbounded_lateness_settings(scratch_dir),
    )
    job.finish()
    origin = F.when(F.col("window_start") < F.lit(cutover_ts), "archive").otherwise(
        "live"
    )
    output_columns = (
        origin.alias("origin"),
        *FOCUS_RESULT_COLUMNS,
        "section",
        "created_at",
    )
    return flatten_results(table.read().select(*output_columns))


def live_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity requests through the intake job; return each request's outcome and event."""
    scratch_dir = new_scratch_path(spark, "live-intake")
    source = get_dataset(data_dir, "activity_requests")
    topic = FolderTopic(f"{scratch_dir}/activity")
    quarantine_path = f"{scratch_dir}/quarantine"
    intake.intake_job(
        spark, source, topic, quarantine_path, _unbounded_lateness_settings(scratch_dir)
    ).catch_up()
    return combine_request_outcomes(
        topic.read(spark), Table(spark, quarantine_path).read()
    )


def live_front_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw results into the live views and return the front page built from them."""
    view_factory = partial(
        views.LiveFrontPage, departments=load(spark, data_dir, "departments")
    )
    return _materialize_view(
        spark, view_factory, get_dataset(data_dir, "result_messages")
    )


def live_clock_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the focus and learning jobs until wall-clock time alone has closed all past windows."""
    scratch_dir = new_scratch_path(spark, "live-clock")
    sink = JsonLinesTopic(f"{scratch_dir}/results.jsonl")

    def build_wall_clock_job(job: Callable[..., StreamJob], name: str) -> StreamJob:
        settings = StreamSettings(
            f"{scratch_dir}/{name}/checkpoint", wall_clock=True, trigger_seconds=1
        )
        return job(
            spark,
            get_dataset(data_dir, name),
            sink,
            f"{scratch_dir}/{name}/quarantine",
            settings,
        )

    run_until(
        datetime.now(UTC) - timedelta(seconds=StreamSettings.lateness_seconds),
        build_wall_clock_job(focus.focus_job, "focus_messages"),
        build_wall_clock_job(learning.learning_job, "activity_messages"),
    )
    return flatten_results(decode(sink.read(spark)))


def insight_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw results into an insight table and return the stored rows."""
    scratch_dir = new_scratch_path(spark, "insight-store")
    source = get_dataset(data_dir, "result_messages")
    table_path = f"{scratch_dir}/insights"
    job = store.insight_store_job(
        spark,
        source,
        table_path,
        f"{scratch_dir}/quarantine",
        _unbounded_lateness_settings(scratch_dir),
    )
    job.catch_up()
    insights = InsightTable(spark, table_path).read().selectExpr(*schemas.INSIGHT)
    return flatten_results(insights.withColumnRenamed("insight_id", "seq"))


def live_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw results into the dashboard's four live views and return all their rows."""
    views_df = _materialize_view(
        spark, views.LiveViews, get_dataset(data_dir, "result_messages")
    )
    output_columns = (
        "focus_score",
        "focus_index",
        "status",
        "trend",
        "is_at_risk",
        "severity",
        "message",
    )
    return views_df.selectExpr(
        "insight_id AS seq",
        "type",
        "entity_id",
        "created_at AS ts",
        "mentor_id",
        *output_columns,
    )


def stream_global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of the global KPIs from the insight stream."""
    return _materialize_view(spark, views.LiveKpis, get_dataset(data_dir, "insights"))


def stream_department_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of each department's top five students from the answer stream."""
    return _materialize_view(
        spark, views.DepartmentLeaders, get_dataset(data_dir, "focus_events")
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of each learner's recommendation from the activity stream."""
    return _materialize_view(
        spark, views.LiveRecommendations, get_dataset(data_dir, "activity_events")
    )


def stream_focus_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, score and status per student and closed window from the answer stream."""
    source = get_dataset(data_dir, "focus_events")
    return _run_window_job(
        spark,
        source,
        lambda events: aggregate_student_windows(to_windowed_answer_counts(events)),
    )


def stream_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and at-risk flag per student and closed window from the answer stream."""
    return _run_to_table(
        spark, focus.student_trend_job, get_dataset(data_dir, "focus_events")
    )


def stream_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit student transitions into and out of the at-risk state from the answer stream."""
    source = get_dataset(data_dir, "focus_events")
    return _run_to_table(spark, focus.student_trend_job, source, changes_only=True)


def stream_deduplicated_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute department focus from the answer stream, deduplicating redelivered answers."""
    source = get_dataset(data_dir, "focus_events")
    return _run_window_job(spark, source, deduplicated_department_windows).drop(
        "window_end"
    )


def stream_learning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parsed activity stream per learner and closed 5-minute window."""
    return _run_window_job(spark, get_dataset(data_dir, "activity_events"), summaries)


def stream_low_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit low-engagement alerts for closed sliding windows from the parsed activity stream."""
    return _run_window_job(
        spark, get_dataset(data_dir, "activity_events"), low_engagement_alerts
    )


def stream_silent_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a learner is inactive for two minutes."""
    source = get_dataset(data_dir, "activity_events")
    before_last_event = F.col("alert_at") < (
        get_max_timestamp(source.read(spark), "ts") or EPOCH
    )
    return _run_to_table(
        spark, window_job, source, operator=silences, where=before_last_event
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle mentor alerts to one per section every five minutes, except for escalations."""
    return _run_to_table(
        spark, alerts.alert_cooldown_job, get_dataset(data_dir, "insights")
    )


def stream_alert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mentor alert to the section's students who were at risk in the preceding minute."""
    return _run_to_table(
        spark, alerts.alert_students_job, get_dataset(data_dir, "insights")
    )


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed activity events per learner and window with a five-second watermark delay."""
    scratch_dir = new_scratch_path(spark, "strict-watermark")
    events = load(spark, data_dir, "activity_events")
    replay.count_in_arrival_order(
        events, f"{scratch_dir}/counts", f"{scratch_dir}/report"
    )
    return Table(spark, f"{scratch_dir}/counts").read()
