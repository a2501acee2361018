"""Focus results for students, sections and departments, with trends, risk flags and alerts.

All results derive from answer counts (`tallies`): partial aggregates of `events`, `correct` and
`time_spent`. A single answer has a count of one, and counts are additive, so the same functions
work on archived answers and on the partial sums that a stream keeps for its open windows.

Trends are computed after answers are aggregated per window. Each student or section then has at
most one row per window regardless of answer volume, so hot keys cannot overload a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids, scores
from classpulse.functions.times import WINDOW_BOUNDS, event_sort_key, event_window
from classpulse.operators.frames import with_reusable_shuffle, union
from classpulse.operators.results import to_results, project_result_fields
from classpulse.rules import FOCUS_RULES, FocusRules

SECTION_KEYS = ("department", "year", "section")


def to_answer_counts(events: DataFrame) -> DataFrame:
    """Convert each answer to a count of one, filling missing fields with defaults."""
    return events.fillna(schemas.FOCUS_DEFAULTS).withColumns(
        {
            "events": F.expr("1L"),
            "correct": F.expr("CAST(correct AS bigint)"),
            "last_event": event_sort_key(),
        }
    )


def to_windowed_answer_counts(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Convert each answer to a count of one and add its event-time `window`."""
    return to_answer_counts(events).select("*", event_window(rules.window_seconds))


def add_up(tallies: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate answer counts to one row per key."""
    return tallies.groupBy(*keys).agg(
        F.expr("sum(events) AS events"),
        F.expr("sum(correct) AS correct"),
        scores.overflow_safe_sum("time_spent").alias("time_spent"),
        F.expr("max(last_event) AS last_event"),
    )


def preaggregate_answers(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Pre-aggregate to a grain that serves students, sections and departments in a single scan."""
    return add_up(
        to_windowed_answer_counts(events, rules),
        "window",
        "user_id",
        *SECTION_KEYS,
        "mentor_id",
    )


def score_students(totals: DataFrame, rules: FocusRules = FOCUS_RULES) -> DataFrame:
    """Compute accuracy, focus score and status from one row of totals per student and window."""
    return (
        totals.withColumns(
            {
                "accuracy": scores.fraction_correct(),
                "focus_score": scores.focus_score(rules),
            }
        )
        .selectExpr("user_id", *WINDOW_BOUNDS, "events", "accuracy", "focus_score")
        .withColumn("status", scores.focus_status(rules))
    )


def aggregate_student_windows(
    tallies: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Compute accuracy, focus score and status per student and non-empty window."""
    return score_students(add_up(tallies, "user_id", "window"), rules)


def aggregate_section_windows(tallies: DataFrame) -> DataFrame:
    """Compute accuracy (0 to 1), answer distribution and latest mentor per section and window.

    The distribution counts answers, which are either correct or incorrect, so `medium` is always 0.
    """
    # Aggregate per mentor first so the pass over all answers remains a hash aggregate.
    totals = (
        add_up(tallies, *SECTION_KEYS, "window", "mentor_id")
        .groupBy(*SECTION_KEYS, "window")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(correct) AS correct"),
            F.expr("max_by(mentor_id, last_event) AS mentor_id"),
        )
    )
    return totals.withColumns(
        {"section_id": ids.section_id(), "focus_index": scores.fraction_correct()}
    ).selectExpr(
        *SECTION_KEYS,
        "section_id",
        *WINDOW_BOUNDS,
        "mentor_id",
        "events",
        "focus_index",
        "struct(correct AS high, 0L AS medium, events - correct AS low) AS distribution",
    )


def aggregate_department_windows(tallies: DataFrame) -> DataFrame:
    """Compute the truncated percent correct (0 to 100) per department and non-empty window."""
    return (
        tallies.groupBy("department", "window")
        .agg(F.expr("sum(events) AS events"), F.expr("sum(correct) AS correct"))
        .selectExpr(
            "department",
            *WINDOW_BOUNDS,
            "events",
            "CAST(correct / events * 100 AS int) AS focus_index",
        )
    )


def deduplicated_department_windows(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Aggregate department windows after deduplicating answers by `seq`.

    Duplicates fall in the same window, so a stream keeps an answer in state exactly as long as
    its window is open. Answers are looked up in the state store one by one, whereas aggregating
    by `seq` would first buffer a task's entire partition of the micro-batch in memory.
    """
    # Use the window's last instant as event time, so answers aren't late or evicted before then.
    answers = to_windowed_answer_counts(events, rules).select(
        F.window_time("window").alias("ts"), "seq", "department", "events", "correct"
    )
    deduplicated = answers.dropDuplicates(["ts", "seq", "department"])
    return aggregate_department_windows(
        deduplicated.select("*", event_window(rules.window_seconds))
    )


def _with_prior_state(
    windows: DataFrame,
    keys: Sequence[str],
    prior_state: DataFrame | None,
    *measures: str,
) -> DataFrame:
    """Add `earlier_<measure>` columns with each key's prior value, or null if it has none."""
    if prior_state is None:
        return windows.selectExpr(
            "*", *(f"NULL AS earlier_{name}" for name in measures)
        )
    renamed = prior_state.selectExpr(
        *keys, *(f"{name} AS earlier_{name}" for name in measures)
    )
    return windows.join(renamed, list(keys), "left")


def with_student_trend(
    students: DataFrame,
    rules: FocusRules = FOCUS_RULES,
    prior_state: DataFrame | None = None,
) -> DataFrame:
    """Add `trend`, `is_at_risk`, `low_streak` and `previous_streak` to student windows.

    Each window is compared with the student's previous one, however old; gaps don't reset state.
    `prior_state` holds each student's last row from a previous call, to resume from. The trend and
    risk flag take one pass, and Spark prunes the extra streak passes unless streaks are selected.
    """
    window_spec = Window.partitionBy("user_id").orderBy("window_start")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(window_spec)
    is_low = F.expr(f"accuracy < {rules.low_accuracy}D")
    prior_streak = F.expr("coalesce(earlier_low_streak, 0L)")
    is_at_risk = is_low
    for offset in range(1, rules.risk_streak):
        is_at_risk &= F.coalesce(
            F.lag(is_low, offset).over(window_spec), prior_streak + row_number > offset
        )
    last_reset_row = F.coalesce(
        F.max(F.when(~is_low, F.col("place"))).over(cumulative_spec), -prior_streak
    )
    return (
        _with_prior_state(students, ["user_id"], prior_state, "accuracy", "low_streak")
        .withColumns(
            {
                "place": row_number,
                "previous": F.coalesce(
                    F.lag("accuracy").over(window_spec), "earlier_accuracy"
                ),
                "is_at_risk": is_at_risk,
            }
        )
        .withColumn("trend", scores.trend("accuracy", "previous"))
        .withColumn("low_streak", F.col("place") - last_reset_row)
        .withColumn(
            "previous_streak",
            F.coalesce(F.lag("low_streak").over(window_spec), prior_streak),
        )
        .selectExpr(
            *students.columns, "trend", "is_at_risk", "low_streak", "previous_streak"
        )
    )


def with_section_trend(
    sections: DataFrame,
    rules: FocusRules = FOCUS_RULES,
    prior_state: DataFrame | None = None,
) -> DataFrame:
    """Add the trend and alert reasons to section windows.

    `prior_state` holds each section's last row from a previous call, to resume from.
    """
    window_spec = Window.partitionBy(*SECTION_KEYS).orderBy("window_start")
    previous_focus = F.coalesce(
        F.lag("focus_index").over(window_spec), "earlier_focus_index"
    )
    return (
        _with_prior_state(sections, SECTION_KEYS, prior_state, "focus_index")
        .withColumn("previous", previous_focus)
        .withColumn("trend", scores.trend("focus_index", "previous"))
        .withColumn("reasons", scores.section_alert_reasons(rules))
        .drop("previous", "earlier_focus_index")
    )


def compute_student_trends(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Aggregate answers into student windows with a trend and risk flag."""
    return with_student_trend(
        aggregate_student_windows(to_windowed_answer_counts(events, rules), rules),
        rules,
    )


def compute_section_trends(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Aggregate answers into section windows with a trend and alert reasons."""
    return with_section_trend(
        aggregate_section_windows(to_windowed_answer_counts(events, rules)), rules
    )


def build_mentor_alerts(
    sections: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Return section windows with low or falling focus, adding a severity and a message."""
    return _with_alert_columns(sections.filter(scores.needs_alert(rules)), rules)


def _with_alert_columns(sections: DataFrame, rules: FocusRules) -> DataFrame:
    return sections.withColumns(
        {"severity": scores.alert_severity(rules), "message": scores.alert_message()}
    )


def detect_risk_changes(
    students: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Return the windows in which a student becomes at risk (ENTER) or recovers (LEAVE)."""
    return students.filter(
        f"is_at_risk != (previous_streak >= {rules.risk_streak})"
    ).selectExpr(
        "user_id",
        "window_end",
        "IF(is_at_risk, 'ENTER', 'LEAVE') AS action",
        "accuracy",
        "IF(is_at_risk, low_streak, previous_streak) AS low_windows",
    )


def combine_focus_results(
    students: DataFrame,
    sections: DataFrame,
    departments: DataFrame,
    rules: FocusRules = FOCUS_RULES,
) -> DataFrame:
    """Union all four focus result types into one DataFrame, distinguished by `type`.

    A section's result and its alert come from the same row, so sections are computed once.
    """
    section_and_alert_types = [schemas.SECTION, schemas.MENTOR_ALERT]
    result_types = F.when(
        scores.needs_alert(rules), F.lit(section_and_alert_types)
    ).otherwise(F.lit([schemas.SECTION]))
    sections_and_alerts = _with_alert_columns(sections, rules).withColumns(
        {"section": F.col("section_id"), "type": F.explode(result_types)}
    )
    return union(
        to_results(students, schemas.STUDENT),
        project_result_fields(sections_and_alerts, section_and_alert_types),
        to_results(departments, schemas.DEPARTMENT),
    )


def compute_results_from_counts(
    tallies: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Compute all four focus result types from the output of `preaggregate_answers`."""
    students = with_student_trend(aggregate_student_windows(tallies, rules), rules)
    sections = with_section_trend(aggregate_section_windows(tallies), rules)
    return combine_focus_results(
        students, sections, aggregate_department_windows(tallies), rules
    )


def compute_focus_insights(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Compute all four focus result types in a single pass over the answers."""
    return compute_results_from_counts(
        with_reusable_shuffle(preaggregate_answers(events, rules), "window"), rules
    )
