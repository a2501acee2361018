"""End-to-end focus and learning pipelines, each run as a single job over bounded input.

All stages write their topics, tables and checkpoints under one directory. A rerun with the same
directory resumes where it stopped without writing duplicates. The focus pipeline finalizes all
windows, so a rerun fails if new input has arrived since it finished.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.jobs.backfill import backfill_learning
from classpulse.jobs.intake import publish_activity
from classpulse.operators.dashboard import get_top_department
from classpulse.operators.insights import compute_global_kpis
from classpulse.operators.learning import build_recommendations
from classpulse.operators.messages import parse_activity_events
from classpulse.rules import FOCUS_RULES, LEARNING_RULES, FocusRules, LearningRules
from classpulse.session import cached
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import overwrite_and_read
from classpulse.sources.topics import FolderTopic, JsonLinesTopic
from classpulse.streaming.focus import focus_job
from classpulse.streaming.job import Source, StreamSettings
from classpulse.streaming.store import insight_store_job

_ROW_COUNTS = {
    "student_rows": schemas.STUDENT,
    "section_rows": schemas.SECTION,
    "department_rows": schemas.DEPARTMENT,
    "alert_rows": schemas.MENTOR_ALERT,
}


def run_focus_pipeline(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    rules: FocusRules = FOCUS_RULES,
) -> DataFrame:
    """Publish and store focus results from raw answers. Return the table's KPIs and row counts."""
    results_topic = JsonLinesTopic(f"{output_dir}/results.jsonl")
    table = InsightTable(spark, f"{output_dir}/insights")

    settings = StreamSettings(f"{output_dir}/checkpoints/focus", lateness_seconds=None)
    focus_job(
        spark, source, results_topic, f"{output_dir}/rejected_answers", settings, rules
    ).finish()

    settings = StreamSettings(f"{output_dir}/checkpoints/store")
    quarantine_path = f"{output_dir}/rejected_results"
    store_job = insight_store_job(
        spark, results_topic, table.path, quarantine_path, settings, date_by_window=True
    )
    store_job.catch_up()

    insights = table.read()
    counts_sql = ", ".join(
        f"count_if(type = '{result_type}') AS {name}"
        for name, result_type in _ROW_COUNTS.items()
    )
    kpi_columns = (
        "total_active",
        "global_focus_index",
        "at_risk_count",
        "top_department",
    )
    return (
        compute_global_kpis(insights)
        .withColumn("counts", insights.agg(F.expr(f"struct({counts_sql})")).scalar())
        .withColumn(
            "top_department", get_top_department(insights).select("department").scalar()
        )
        .selectExpr("as_of", "counts.*", *kpi_columns)
    )


def run_learning_pipeline(
    requests: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    rules: LearningRules = LEARNING_RULES,
) -> DataFrame:
    """Publish, summarise and store activity requests. Return each account's stored recommendation."""
    spark = requests.sparkSession
    activity_topic = FolderTopic(f"{output_dir}/activity")
    table = InsightTable(spark, f"{output_dir}/insights")
    publish_activity(requests, activity_topic, f"{output_dir}/rejected_requests")
    with cached(parse_activity_events(activity_topic.read(spark))) as events:
        backfill_learning(events, table, rules=rules)
    return overwrite_and_read(
        build_recommendations(accounts, table.read(), rules),
        f"{output_dir}/recommendations",
    )
