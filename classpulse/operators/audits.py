"""Data quality checks on stored data: id/class mismatches, late events and missing results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids, scores
from classpulse.functions.times import MICROS_PER_SECOND, period_number
from classpulse.operators.focus import SECTION_KEYS
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.rules import FOCUS_RULES, FocusRules

LATENESS_THRESHOLDS_SECONDS = (0, 5, 30, 300, 3600, 86400)


def find_hierarchy_violations(events: DataFrame) -> DataFrame:
    """Find students with answers whose section keys are missing or don't match their user id."""
    prefix_sql = "concat(department, '_', year, '_', section, '_')"
    id_matches_sql = r"startswith(user_id, prefix) AND substr(user_id, length(prefix) + 1) RLIKE r'\A\d+\z'"
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", *SECTION_KEYS)
        .agg(F.expr("count(*) AS answers"), F.expr("max(ts) AS last_at"))
        .withColumn("prefix", F.expr(prefix_sql))
        .withColumn("fits", F.expr(id_matches_sql))
        .groupBy("user_id")
        .agg(
            F.expr("sum(answers) AS events"),
            F.expr("sum(IF(prefix IS NULL, answers, 0)) AS incomplete"),
            F.expr("sum(IF(NOT fits, answers, 0)) AS mismatched"),
            F.expr("count(prefix) AS placements"),
            F.expr("max(IF(fits, NULL, last_at)) AS last_fault"),
        )
        .filter("last_fault IS NOT NULL")
    )


def with_arrival_delay(events: DataFrame, window_seconds: int) -> DataFrame:
    """Add `delay`: the stream time at a row's arrival minus its window end, in microseconds.

    Stream time is the maximum ts among rows with a lower seq. The delay is negative if the row's
    window is still open, and null for the first row. Identical rows are deduplicated and counted
    in `copies`, and `period` is the window index.
    """
    arrivals = SkewAwareWindow(events, [], ["seq"], merge_copies=True)
    return (
        arrivals.fold_earlier("max", reached=F.unix_micros("ts"))
        .withColumn("period", period_number("ts", window_seconds))
        .withColumn(
            "delay",
            F.expr(f"reached - (period + 1) * {window_seconds * MICROS_PER_SECOND}L"),
        )
        .drop("reached")
    )


def count_lateness_losses(
    events: DataFrame,
    window_seconds: int,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS,
) -> DataFrame:
    """Count dropped events and affected user windows per allowed-lateness threshold in seconds."""
    window_counts = (
        with_arrival_delay(events.select("seq", "ts", "user_id"), window_seconds)
        # On-time rows are only counted, so they don't need to be shuffled by user and window.
        .groupBy(
            F.expr(
                f"IF(delay >= {min(thresholds) * MICROS_PER_SECOND}, struct(user_id, period), NULL)"
            )
        ).agg(
            F.expr("count(*) AS events"),
            *(
                F.expr(
                    f"count_if(delay >= {threshold * MICROS_PER_SECOND}) AS late_{threshold}"
                )
                for threshold in thresholds
            ),
        )
    )
    losses_sql = ", ".join(
        f"""struct({threshold} AS allowed_seconds,
                   coalesce(sum(events), 0) AS events,
                   coalesce(sum(late_{threshold}), 0) AS late_events,
                   count_if(late_{threshold} > 0) AS late_windows)"""
        for threshold in thresholds
    )
    return window_counts.selectExpr(f"array({losses_sql}) AS losses").selectExpr(
        "inline(losses)"
    )


def find_missing_results(
    insights: DataFrame, rules: FocusRules = FOCUS_RULES
) -> DataFrame:
    """Find focus results that are implied by others in the same window but were never stored.

    A student result or an alert implies a section result, which in turn implies a department result
    and possibly an alert. Each row emits references to itself and to the results it implies, so a
    single aggregation finds the missing ones.
    """
    is_student, is_section, is_department, is_alert = (
        F.col("type") == result_type for result_type in schemas.FOCUS_TYPES
    )
    parsed_sections = F.regexp_extract_all(
        "message", F.lit(r"(?s)\ASection (.*) focus index is ")
    )
    alert_section = F.when(is_alert, F.coalesce("section", F.get(parsed_sections, 0)))

    def build_reference(
        result_type: str, entity_id: Column, is_stored: bool = False
    ) -> Column:
        fields = {
            "type": F.lit(result_type),
            "entity_id": entity_id,
            "is_stored": F.lit(is_stored),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    section = F.col("section_id")
    department = F.col("department")
    references = F.array(
        build_reference(schemas.SECTION, F.when(is_section, section), is_stored=True),
        build_reference(
            schemas.DEPARTMENT, F.when(is_department, department), is_stored=True
        ),
        build_reference(schemas.MENTOR_ALERT, alert_section, is_stored=True),
        build_reference(
            schemas.SECTION,
            F.when(is_student, ids.student_section()).otherwise(alert_section),
        ),
        build_reference(schemas.DEPARTMENT, F.when(is_section, department)),
        build_reference(
            schemas.MENTOR_ALERT,
            F.when(is_section & scores.needs_alert(rules), section),
        ),
    )
    window_seconds = rules.window_seconds
    window_end = F.timestamp_seconds(
        period_number("created_at", window_seconds) * window_seconds
    )
    return (
        insights.select(
            "insight_id", window_end.alias("window_end"), F.inline(references)
        )
        .filter("entity_id IS NOT NULL")
        .groupBy("type", "entity_id", "window_end")
        .agg(
            F.expr("count(*) AS witnesses"),
            F.expr("min(insight_id) AS first_witness"),
            F.expr("bool_or(is_stored) AS is_stored"),
        )
        .filter("NOT is_stored")
        .drop("is_stored")
    )
