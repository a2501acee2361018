"""Approximate aggregations that shuffle only mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.functions.times import utc_day, utc_week
from classpulse.operators.insights import filter_by_type
from classpulse.rules import FOCUS_RULES, FocusRules

# 2^14 registers give distinct counts a standard error of about 0.8%, in at most 16 kB.
_HLL_LG_CONFIG_K = 14
# Keeps the rank error of a quantile near 0.15%.
_KLL_K = 2000
# Keeps the frequency error below 0.2% of the total row count.
_MAX_TRACKED_LOGINS = 1500


def _user_sketch() -> Column:
    # Ids are hashed first because the sketch would ignore the empty string.
    return F.expr(f"hll_sketch_agg(xxhash64(user_id), {_HLL_LG_CONFIG_K}) AS sketch")


def build_student_sketches(insights: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of the students with a result, per department and day."""
    return (
        filter_by_type(insights, schemas.STUDENT, "user_id")
        .groupBy(
            ids.student_department().alias("department"),
            utc_day("created_at").alias("day"),
        )
        .agg(_user_sketch())
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per department and day, per department, per day and in total."""
    level_sql = "elt(CAST(grouping_id() AS int) + 1, 'department_day', 'department', 'day', 'total')"
    return (
        sketches.cube("department", "day")
        .agg(
            F.expr(f"{level_sql} AS level"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS students"),
        )
        .selectExpr("level", "department", "day", "students")
    )


def estimate_rolling_learners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct learners over each trailing window, for every day in the date range."""
    learner_events = events.filter("user_id IS NOT NULL").withColumn(
        "day", utc_day("ts")
    )
    date_range = learner_events.selectExpr("sequence(min(day), max(day)) AS days")
    estimate_exprs = {
        f"active_{days}": f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sketch, NULL)))"
        for days in window_days
    }
    active_counts = (
        learner_events.groupBy("day")
        .agg(_user_sketch())
        .selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in estimate_exprs.items()))
    )
    date_spine = date_range.selectExpr("explode(days) AS day")
    return date_spine.join(active_counts, "day", "left").fillna(0, list(estimate_exprs))


def estimate_time_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rules: FocusRules = FOCUS_RULES,
) -> DataFrame:
    """Estimate time_spent percentiles of correct and incorrect answers, per department and year."""
    keys = ("department", "year", "correct")
    return (
        events.filter("time_spent IS NOT NULL")
        .fillna(schemas.FOCUS_DEFAULTS)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"count_if(time_spent > {rules.full_engagement_time}) AS over_cap"),
            F.expr(f"kll_sketch_agg_bigint(time_spent, {_KLL_K}) AS sketch"),
        )
        .selectExpr(
            *keys,
            "events",
            "over_cap",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}"
                for p in percentiles
            ),
        )
    )


def find_heavy_hitter_logins(events: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the logins whose estimated share of a week's answers is at least `min_share`."""
    # Upper bound on how many logins can reach min_share, allowing for sketch error.
    top_k = int(2 / min_share)
    max_items_tracked = max(_MAX_TRACKED_LOGINS, 10 * top_k)
    return (
        events.fillna(schemas.FOCUS_DEFAULTS)
        .groupBy(utc_week("ts").alias("week_start"))
        .agg(
            F.expr("count(*) AS week_events"),
            F.expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked}) AS logins"),
        )
        .selectExpr("week_start", "inline(logins) AS (user_id, events)", "week_events")
        .filter(f"events >= week_events * {min_share}D")
    )
