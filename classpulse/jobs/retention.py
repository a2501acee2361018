"""Retention for the insight table: roll up old rows that no view displays into daily totals."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions.times import utc_day
from classpulse.operators import dashboard
from classpulse.operators.frames import EPOCH, get_max_timestamp, sum_by_key, union
from classpulse.operators.insights import STORED_ORDER, entity_id, newest_per_entity
from classpulse.session import Workspace
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import Table

_DAILY_KEY_SCHEMA = {"day": "date", "type": "string", "entity_id": "string"}
_TOTALS = {"expired": "bigint", "metric_rows": "bigint", "metric_sum": "double"}
_METRIC_SQL = f"""CASE type WHEN '{schemas.STUDENT}' THEN focus_score
                        WHEN '{schemas.SUMMARY}' THEN engagement_score
                        ELSE focus_index END"""


def _aggregate_by_day(insights: DataFrame, *agg_exprs: str) -> DataFrame:
    group_keys = (
        utc_day("created_at").alias("day"),
        "type",
        entity_id().alias("entity_id"),
    )
    return insights.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))


def _get_displayed_ids(insights: DataFrame) -> DataFrame:
    views = (
        newest_per_entity,
        dashboard.recent_section_insights,
        dashboard.mentor_alert_history,
        dashboard.recent_alerts,
    )
    return union(*(view(insights).select(*STORED_ORDER) for view in views))


class Retention:
    """Maintains the retained insights (`kept`) and the daily totals of expired insights.

    The totals table also stores the key of every counted row (a receipt) in the same write.
    This makes the rollup idempotent: each row counts once, even after reruns or interrupted runs.
    """

    def __init__(self, spark: SparkSession, retained_path: str, totals: str):
        columns = {
            **_DAILY_KEY_SCHEMA,
            **_TOTALS,
            **schemas.select_columns(schemas.INSIGHT, *STORED_ORDER),
        }
        self.kept = InsightTable(spark, retained_path)
        self._folded = Table(spark, totals, {**columns, "holds": "string"}, ["holds"])

    def apply(self, insights: DataFrame, days: int = 7) -> None:
        """Retain the latest day of insights, the preceding `days`, and rows a view still displays."""
        latest_ts = get_max_timestamp(insights, "created_at") or EPOCH
        is_old = F.col("created_at") < datetime.combine(
            latest_ts - timedelta(days), time(), UTC
        )
        join_keys = list(STORED_ORDER)
        receipts = self._folded.read().filter("holds = 'receipts'")
        candidates = insights.filter(is_old).join(receipts, join_keys, "anti")
        with Workspace(insights.sparkSession) as workspace:
            displayed_ids = workspace.write(_get_displayed_ids(insights).filter(is_old))
            expired = candidates.join(displayed_ids, join_keys, "anti")
            totals = _aggregate_by_day(
                expired,
                "count(*) AS expired",
                f"count({_METRIC_SQL}) AS metric_rows",
                f"coalesce(sum({_METRIC_SQL}), 0D) AS metric_sum",
                "'totals' AS holds",
            )
            self._folded.append(
                union(totals, expired.selectExpr(*join_keys, "'receipts' AS holds"))
            )
            self.kept.replace(
                union(
                    insights.filter(~is_old),
                    candidates.join(displayed_ids, join_keys, "semi"),
                )
            )

    def totals(self) -> DataFrame:
        """Return the expired row count, metric count and metric sum per day, type and entity."""
        partial_totals = (
            self._folded.read()
            .filter("holds = 'totals'")
            .select(*_DAILY_KEY_SCHEMA, *_TOTALS)
        )
        return sum_by_key(partial_totals, *_DAILY_KEY_SCHEMA)

    def report(self) -> DataFrame:
        """Return the daily totals with the retained row count and the maximum retained id."""
        retained = _aggregate_by_day(
            self.kept.read(), "count(*) AS kept", "max(insight_id) AS last_kept_id"
        )
        combined = sum_by_key(union(retained, self.totals()), *_DAILY_KEY_SCHEMA)
        return combined.fillna(0, ["kept", *_TOTALS]).select(
            *_DAILY_KEY_SCHEMA, "kept", *_TOTALS, "last_kept_id"
        )
