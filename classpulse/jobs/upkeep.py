"""Maintenance jobs that read the insight table: dashboard refresh, compaction and replay."""

from datetime import datetime

from pyspark.sql import DataFrame

from classpulse.functions.scores import status_label
from classpulse.operators import dashboard
from classpulse.operators.frames import get_max_timestamp
from classpulse.operators.insights import (
    compute_global_kpis,
    scan,
    deduplicate_redeliveries,
)
from classpulse.operators.results import encode
from classpulse.session import Workspace
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import SnapshotStore
from classpulse.sources.topics import Topic


def refresh_dashboard_snapshot(
    insights: DataFrame,
    departments: DataFrame,
    output_path: str,
    as_of: datetime | None = None,
) -> SnapshotStore:
    """Publish all dashboard views as one snapshot, by default as of the latest insight."""
    as_of = as_of or get_max_timestamp(insights, "created_at")
    history = scan(insights, until=as_of)
    snapshots = SnapshotStore(insights.sparkSession, output_path)
    with Workspace(insights.sparkSession) as workspace:
        current = workspace.write(dashboard.select_dashboard_insights(history))
        rosters = dashboard.section_rosters(current)
        snapshots.publish(
            {
                "front_page": dashboard.front_page(
                    compute_global_kpis(history, as_of), current, departments
                ),
                "section_heatmaps": dashboard.build_section_heatmap(current),
                "section_rosters": rosters.withColumn("status_label", status_label()),
                "mentor_alert_histories": dashboard.mentor_alert_history(current),
            }
        )
    return snapshots


def compact_insights(insights: DataFrame, output_path: str) -> InsightTable:
    """Deduplicate redelivered insights into a new table, recording their count in `copies`."""
    table = InsightTable(insights.sparkSession, output_path, copies="bigint")
    table.replace(deduplicate_redeliveries(insights))
    return table


def replay_insights(insights: DataFrame, sink: Topic) -> None:
    """Republish stored insights using their original JSON schemas."""
    sink.publish(encode(insights))
