"""Reports over the full answer archive.

Each report first aggregates answers per window, day or week. The window function partition for a
student or section is then bounded by the number of periods, not by the number of answers.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions import ids, scores
from classpulse.functions.times import utc_day, utc_week
from classpulse.operators.focus import (
    SECTION_KEYS,
    add_up,
    to_answer_counts,
    aggregate_student_windows,
    to_windowed_answer_counts,
)
from classpulse.operators.smoothing import with_moving_average
from classpulse.rules import FOCUS_RULES, FocusRules
from classpulse.session import checkpoint_frame


def compute_daily_rollup(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Roll up daily focus and exact student counts by section, year, department and college."""
    daily_counts = add_up(
        to_answer_counts(events), utc_day("ts").alias("day"), *SECTION_KEYS, "user_id"
    )
    grouping_sets = [
        ["day", *SECTION_KEYS[:depth]] for depth in range(len(SECTION_KEYS) + 1)
    ]
    totals = daily_counts.groupingSets(grouping_sets, "day", *SECTION_KEYS).agg(
        F.expr("count(DISTINCT user_id) AS students"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("events", "correct", "time_spent")
        ),
    )
    level_expr = """CASE WHEN section IS NOT NULL THEN 'section'
                    WHEN year IS NOT NULL THEN 'year'
                    WHEN department IS NOT NULL THEN 'department'
                    ELSE 'college' END"""
    return totals.withColumn("focus_score", scores.focus_score(rules)).selectExpr(
        "day",
        f"{level_expr} AS level",
        *SECTION_KEYS,
        "events",
        "students",
        "correct / events AS accuracy",
        "focus_score",
    )


def compute_student_distribution(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Count students with high, medium and low accuracy per section and window."""
    is_high = f"accuracy >= {rules.high_accuracy}D"
    is_low = f"accuracy < {rules.low_accuracy}D"
    return (
        add_up(
            to_windowed_answer_counts(events, rules), *SECTION_KEYS, "window", "user_id"
        )
        .withColumn("accuracy", scores.fraction_correct())
        .groupBy(
            "department",
            ids.section_id().alias("section_id"),
            F.expr("window.start AS window_start"),
        )
        .agg(
            F.expr("count(*) AS students"),
            F.expr(f"count_if({is_high}) AS high"),
            F.expr(f"count_if(NOT ({is_high} OR {is_low})) AS medium"),
            F.expr(f"count_if({is_low}) AS low"),
        )
    )


def rank_students_weekly(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Compute each student's weekly score, section rank and change since their last active week.

    Ranks are derived from student counts per score, which avoids sorting a large section.
    """
    answer_counts = to_answer_counts(events.filter("contains(user_id, '_')"))
    totals = add_up(answer_counts, "user_id", utc_week("ts").alias("week_start")).drop(
        "last_event"
    )
    weekly_scores = checkpoint_frame(totals).withColumns(
        {"section_id": ids.student_section(), "focus_score": scores.focus_score(rules)}
    )
    score_keys = ["section_id", "week_start", "focus_score"]
    section_week_spec = Window.partitionBy("section_id", "week_start")
    cumulative_count = F.sum("count").over(
        section_week_spec.orderBy(F.desc("focus_score"))
    )
    score_counts = (
        weekly_scores.groupBy(*score_keys)
        .count()
        .withColumns(
            {
                "as_good": cumulative_count,
                "class_size": F.sum("count").over(section_week_spec),
            }
        )
    )
    previous_score = F.lag("focus_score").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    return (
        weekly_scores.withColumn("last_score", previous_score)
        .join(score_counts, score_keys)
        .selectExpr(
            "user_id",
            "week_start",
            "section_id",
            "events",
            "focus_score",
            "CAST(as_good - count + 1 AS int) AS rank",
            "class_size",
            "focus_score - last_score AS score_change",
        )
    )


def sweep_risk_rules(
    events: DataFrame,
    thresholds: Sequence[int] = (20, 30, 40, 50, 60),
    streak_lengths: Sequence[int] = (1, 2, 3, 4),
    rules: FocusRules = FOCUS_RULES,
) -> DataFrame:
    """Count the windows and students flagged by each pair of percent threshold and streak length.

    A window ends a low streak of length n if the maximum over the last n windows is below the
    threshold, so a single pass over each student's windows evaluates every combination.
    """
    window_spec = Window.partitionBy("user_id").orderBy("window.start")
    rolling_max_columns = {
        f"best_of_{streak}": F.when(
            F.row_number().over(window_spec) >= streak,
            F.array_max(
                F.array(
                    *(
                        F.lag("percent", offset).over(window_spec)
                        for offset in range(streak)
                    )
                )
            ),
        )
        for streak in streak_lengths
    }
    param_grid = list(product(thresholds, streak_lengths))
    flagged_counts = (
        add_up(to_windowed_answer_counts(events, rules), "user_id", "window")
        .withColumn("percent", scores.percent_correct())
        .withColumns(rolling_max_columns)
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if(best_of_{n} < {threshold}) AS by_{threshold}_{n}")
                for threshold, n in param_grid
            )
        )
    )
    outcome_structs = ", ".join(
        f"""struct({threshold} AS limit_percent,
                   {streak} AS streak,
                   coalesce(sum(by_{threshold}_{streak}), 0) AS flagged_windows,
                   count_if(by_{threshold}_{streak} > 0) AS flagged_students)"""
        for threshold, streak in param_grid
    )
    return flagged_counts.selectExpr(
        f"array({outcome_structs}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def build_mentor_history(events: DataFrame) -> DataFrame:
    """Build each section's mentor history (SCD Type 2) from the most frequent mentor per day."""
    daily_mentors = (
        events.dropna(subset=[*SECTION_KEYS, "mentor_id"])
        .groupBy(*SECTION_KEYS, utc_day("ts").alias("day"), "mentor_id")
        .count()
        .groupBy(*SECTION_KEYS, "day")
        .agg(F.expr("min_by(mentor_id, struct(-count, mentor_id)) AS mentor_id"))
    )
    section_spec = Window.partitionBy(*SECTION_KEYS)
    ordered_spec = section_spec.orderBy("day")
    mentor_changes = daily_mentors.withColumns(
        {
            "predecessor": F.lag("mentor_id").over(ordered_spec),
            "days_before": F.row_number().over(ordered_spec) - 1,
            "all_days": F.count("*").over(section_spec),
        }
    ).filter("mentor_id IS DISTINCT FROM predecessor")
    days_before_next_change = F.coalesce(
        F.lead("days_before").over(ordered_spec), "all_days"
    )
    return mentor_changes.select(
        *SECTION_KEYS,
        F.col("day").alias("valid_from"),
        F.lead("day").over(ordered_spec).alias("valid_to"),
        "mentor_id",
        (days_before_next_change - F.col("days_before")).alias("active_days"),
    )


def smooth_focus_scores(
    events: DataFrame, alpha: float = 0.2, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Return student scores per window and a moving average that weights the latest by `alpha`."""
    student_windows = aggregate_student_windows(
        to_windowed_answer_counts(events, rules), rules
    )
    window_scores = student_windows.select("user_id", "window_start", "focus_score")
    smoothed_scores = with_moving_average(
        window_scores, ["user_id"], "window_start", alpha, smoothed="focus_score"
    )
    # Clamp, as floating-point error could push a run of maximum or minimum scores out of range.
    clamp_expr = f"least({rules.max_score}, greatest({rules.min_score}, smoothed))"
    return smoothed_scores.withColumn("smoothed", F.expr(clamp_expr))
