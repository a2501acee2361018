"""Merge late answers, which arrive after their window has closed, into stored student results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.functions.times import MICROS_PER_SECOND, event_window
from classpulse.operators import focus
from classpulse.operators.audits import with_arrival_delay
from classpulse.operators.frames import EPOCH
from classpulse.rules import FOCUS_RULES, FocusRules
from classpulse.session import checkpoint_frame
from classpulse.sources.tables import KeyedTable

_MERGE_KEYS = ["user_id", "window_start"]
_WINDOW_MEASURES = ("accuracy", "focus_score", "status")
_MEASURES = (*_WINDOW_MEASURES, "trend", "is_at_risk")


def find_late_answers(
    events: DataFrame, lateness_seconds: int = 5, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Return seq, ts and user_id for answers a streaming job with this allowed lateness would drop."""
    delays = with_arrival_delay(
        events.select("seq", "ts", "user_id"), rules.window_seconds
    )
    return delays.filter(f"delay >= {lateness_seconds * MICROS_PER_SECOND}").select(
        "seq", "ts", "user_id"
    )


def recompute_late_windows(
    late_answers: DataFrame, archive: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Recompute student windows with late answers, scanning only their time range in the archive."""
    stale_windows = late_answers.select(
        "user_id", event_window(rules.window_seconds)
    ).distinct()
    bounds = stale_windows.selectExpr(
        "unix_micros(min(window.start))", "unix_micros(max(window.end))"
    )
    start, end = (
        EPOCH + timedelta(microseconds=micros or 0) for micros in bounds.first()
    )
    events_in_range = archive.filter((F.col("ts") >= start) & (F.col("ts") < end))
    answers = focus.to_windowed_answer_counts(events_in_range, rules).join(
        stale_windows, stale_windows.columns, "semi"
    )
    return focus.score_students(focus.add_up(answers, *stale_windows.columns), rules)


class StudentResults(KeyedTable):
    """A stored table of student results, with one row per student and window."""

    def __init__(self, spark: SparkSession, path: str, rules: FocusRules = FOCUS_RULES):
        schema = schemas.select_columns(
            schemas.STORED_INSIGHT, *_MERGE_KEYS, *_MEASURES
        )
        super().__init__(
            spark, path, schema, _MERGE_KEYS, locality=ids.section_clustering_key()
        )
        self.rules = rules

    def load(self, events: DataFrame) -> None:
        """Overwrite the table with student results computed from `events`."""
        self.replace(focus.compute_student_trends(events, self.rules))

    def merge_late(self, late_answers: DataFrame, archive: DataFrame) -> DataFrame:
        """Upsert the windows affected by late answers and update subsequent trends and risk flags.

        The merge is idempotent because windows are recomputed from `archive`, which must include
        the late answers. Return the inserted and updated rows, with an `action` column and their
        previous values in old_* columns.
        """
        late_answers = late_answers.fillna(
            schemas.select_columns(schemas.FOCUS_DEFAULTS, "user_id")
        )
        recomputed = recompute_late_windows(late_answers, archive, self.rules)

        existing = self.lookup(late_answers).withColumnsRenamed(
            {name: f"old_{name}" for name in _MEASURES}
        )
        windows = existing.join(recomputed, _MERGE_KEYS, "full").withColumns(
            {name: F.coalesce(name, f"old_{name}") for name in _WINDOW_MEASURES}
        )
        changes = checkpoint_frame(
            focus.with_student_trend(windows, self.rules)
            .filter(
                " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in _MEASURES)
            )
            .selectExpr(
                *_MERGE_KEYS,
                "IF(old_status IS NULL, 'inserted', 'updated') AS action",
                *_MEASURES,
                *(f"old_{name}" for name in _MEASURES),
            )
        )
        self.upsert(changes)
        return changes
