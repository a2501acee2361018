"""Backfill the insight table by recomputing results from the event archives."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions.times import DAY_SECONDS, MICROS_PER_SECOND, utc_day
from classpulse.operators import focus, learning
from classpulse.operators.frames import union
from classpulse.operators.results import to_insights
from classpulse.rules import FOCUS_RULES, LEARNING_RULES, FocusRules, LearningRules
from classpulse.session import Workspace, cached
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import Table

_AT_MIDNIGHT = f"unix_micros(created_at) % {DAY_SECONDS * MICROS_PER_SECOND} = 0"


def _collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    return sorted(day for (day,) in df.select(utc_day(column)).distinct().collect())


def _build_partition_predicate(result_types: tuple[str, ...], dates: list[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"result_type IN {result_types} AND date IN ({date_literals})"


def load_window_counts(
    window_counts: DataFrame,
    table: InsightTable,
    start_date: date | None = None,
    end_date: date | None = None,
    rules: FocusRules = FOCUS_RULES,
) -> None:
    """Overwrite focus results for each window end date in the materialized `window_counts`.

    A window that ends at midnight contains the previous day's answers. Each date's midnight and
    non-midnight results are therefore overwritten separately, and only if the input has a
    matching window.
    """
    window_ends = window_counts.selectExpr("window.end AS created_at")
    coverage = (
        window_ends.select(F.expr(_AT_MIDNIGHT), utc_day("created_at"))
        .distinct()
        .collect()
    )
    dates: dict[bool, list[date]] = {}
    for at_midnight, day in sorted(coverage):
        if (start_date or day) <= day <= (end_date or day):
            dates.setdefault(at_midnight, []).append(day)
    if dates:
        predicates = (
            f"{_build_partition_predicate(schemas.FOCUS_TYPES, days)} AND ({_AT_MIDNIGHT}) = {at_midnight}"
            for at_midnight, days in dates.items()
        )
        results = to_insights(focus.compute_results_from_counts(window_counts, rules))
        date_filter = utc_day("created_at").isin(
            [day for days in dates.values() for day in days]
        )
        table.replace(results.filter(date_filter), where=" OR ".join(predicates))


def backfill_focus(
    events: DataFrame,
    table: InsightTable,
    start_date: date | None = None,
    end_date: date | None = None,
    rules: FocusRules = FOCUS_RULES,
) -> None:
    """Overwrite focus results for the dates in an answer archive, within an optional inclusive range.

    Other dates and result types are preserved, including dates in gaps in the archive. Answers
    before `start_date` are still read because trends and streaks have an unbounded lookback.
    """
    if end_date:
        events = events.filter(
            F.col("ts") < datetime.combine(end_date + timedelta(days=1), time(), UTC)
        )
    with Workspace(events.sparkSession) as workspace:
        window_counts = workspace.write(focus.preaggregate_answers(events, rules))
        load_window_counts(window_counts, table, start_date, end_date, rules)


def backfill_learning(
    events: DataFrame,
    table: InsightTable,
    quarantine_path: str | None = None,
    rules: LearningRules = LEARNING_RULES,
) -> None:
    """Upsert summaries and low-engagement alerts computed from an activity archive.

    The archive is the source of truth for every user and window it has activity for: the summary
    is replaced and stale alerts are deleted. All other stored rows are preserved. If
    `quarantine_path` is set, that table is overwritten with the events that have no user_id.
    """
    if quarantine_path:
        Table(events.sparkSession, quarantine_path).replace(
            events.filter("user_id IS NULL")
        )
    results = to_insights(learning.compute_learning_insights(events, rules))
    if not table.exists():
        table.append(results)
        return

    summary_windows = learning.activity_counts(events, rules.summary_seconds)
    alert_windows = learning.activity_counts(
        events, rules.alert_seconds, rules.alert_slide_seconds
    )
    affected_windows = union(
        summary_windows.withColumn("type", F.lit(schemas.SUMMARY)),
        alert_windows.withColumn("type", F.lit(schemas.ENGAGEMENT_ALERT)),
    )
    with cached(affected_windows):
        if dates := _collect_distinct_dates(affected_windows, "window_end"):
            partition_predicate = _build_partition_predicate(
                schemas.LEARNING_TYPES, dates
            )
            join_keys = ["type", "user_id", "window_start"]
            unaffected_rows = (
                table.read()
                .filter(partition_predicate)
                .join(affected_windows, join_keys, "anti")
            )
            table.replace(union(unaffected_rows, results), where=partition_predicate)
