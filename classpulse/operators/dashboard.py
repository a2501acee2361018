"""Dashboard views over the stored results, covering all students, sections and mentors.

`lookups` provides the same views for a single id. Every sort order ends with an id, so ties are
broken deterministically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.functions.scores import round_half_up
from classpulse.operators.frames import (
    last_per_key,
    conform_to_schema,
    top_n,
    top_n_per_key,
    union,
)
from classpulse.operators.insights import (
    get_latest_per_key,
    newest_per_entity,
    filter_by_type,
)
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.session import checkpoint_frame

SECTIONS_SHOWN = 10
MENTOR_ALERTS_SHOWN = 20
USER_INSIGHT_ORDER = ("created_at", "type", "insight_id")

_FRONT_PAGE_SCHEMA = {
    "panel": "string",
    "place": "bigint",
    "label": "string",
    "amount": "double",
}


def newest_first_order(tie_breaker: str) -> list[Column]:
    """Return the sort order for result feeds, newest first."""
    return [F.desc("created_at"), F.asc_nulls_last(tie_breaker), F.desc("insight_id")]


def _get_latest_by_type(insights: DataFrame, result_type: str) -> DataFrame:
    return get_latest_per_key(
        insights, result_type, *schemas.RESULT_FIELDS_BY_TYPE[result_type]
    )


def student_rank_order() -> list[Column]:
    """Return the sort order for students on rosters and leaderboards."""
    return [F.desc_nulls_last("focus_score"), F.asc("user_id")]


def latest_students(insights: DataFrame) -> DataFrame:
    """Return the latest result for each student."""
    return _get_latest_by_type(insights, schemas.STUDENT).fillna({"is_at_risk": False})


def get_latest_sections(insights: DataFrame) -> DataFrame:
    """Return the latest result for each section."""
    return _get_latest_by_type(insights, schemas.SECTION)


def get_latest_departments(insights: DataFrame) -> DataFrame:
    """Return the latest result for each department."""
    return _get_latest_by_type(insights, schemas.DEPARTMENT)


def get_latest_user_insights(insights: DataFrame) -> DataFrame:
    """Return each user's latest result of any type, preferring summaries to alerts on ties."""
    display_columns = (
        "accuracy",
        "focus_score",
        "engagement_score",
        "weak_topic",
        "alert",
    )
    user_insights = insights.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "insight_id", "created_at", "type", *display_columns
    )
    return last_per_key(user_insights, ["user_id"], USER_INSIGHT_ORDER)


def recent_section_insights(
    insights: DataFrame, count: int = SECTIONS_SHOWN
) -> DataFrame:
    """Return each department's latest section results. A section can appear more than once."""
    sections = filter_by_type(insights, schemas.SECTION, "department")
    display_columns = (
        "insight_id",
        "created_at",
        "section_id",
        "mentor_id",
        "focus_index",
        "trend",
    )
    ranked = top_n_per_key(
        sections, ["department"], newest_first_order("section_id"), count
    )
    return ranked.selectExpr("department", "rank", *display_columns)


def mentor_alert_history(
    insights: DataFrame, count: int = MENTOR_ALERTS_SHOWN
) -> DataFrame:
    """Return the latest alerts for each mentor."""
    alerts = filter_by_type(insights, schemas.MENTOR_ALERT, "mentor_id")
    return top_n_per_key(
        alerts, ["mentor_id"], newest_first_order("section"), count
    ).selectExpr(
        "mentor_id",
        "rank",
        "insight_id",
        "created_at",
        "section",
        "severity",
        "message",
    )


def recent_alerts(insights: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest mentor alerts across the college, with all columns."""
    return top_n(
        filter_by_type(insights, schemas.MENTOR_ALERT),
        newest_first_order("section"),
        count,
    )


def section_rosters(
    insights: DataFrame, section_id: str | None = None, anywhere: bool = False
) -> DataFrame:
    """Return each section's students with their latest results, ranked by focus score.

    If `section_id` is given, only read students whose ids start with that section's prefix, or
    contain it if `anywhere` is set. As a result, AERO-2-A also matches students in AERO-2-AB.
    """
    user_id = F.col("user_id")
    if section_id is None:
        predicate = user_id.contains("_")
        section = ids.student_section()
    else:
        section = F.lit(section_id)
        prefix = ids.section_prefix(section)
        predicate = user_id.contains(prefix) if anywhere else user_id.startswith(prefix)
    students = latest_students(insights.filter(predicate)).withColumn(
        "section_id", section
    )
    ranked = SkewAwareWindow(
        checkpoint_frame(students), ["section_id"], student_rank_order()
    ).numbered("rank", "int")
    return ranked.selectExpr(
        "user_id",
        "section_id",
        "rank",
        "focus_score",
        "status",
        "accuracy",
        "is_at_risk",
        "trend",
    )


def match_students_by_prefix(insights: DataFrame) -> DataFrame:
    """Match students to sections by id prefix, and flag matches with a student's own section.

    Each student id is truncated to every distinct section prefix length, making this an equi-join.
    The fan-out is bounded by the length of the longest id.
    """
    sections = (
        filter_by_type(insights, schemas.SECTION)
        .filter("section_id != ''")
        .select("section_id")
        .distinct()
        .withColumn("prefix", ids.section_prefix("section_id"))
    )
    prefix_lengths = sections.agg(F.expr("collect_set(length(prefix))")).scalar()
    student_prefixes = (
        filter_by_type(insights, schemas.STUDENT, "user_id")
        .select("user_id")
        .distinct()
        .withColumn("lengths", prefix_lengths)
        .selectExpr(
            "user_id", "explode(filter(lengths, n -> n <= length(user_id))) AS n"
        )
        .selectExpr("user_id", "left(user_id, n) AS prefix")
    )
    is_own_section = ids.student_prefix().eqNullSafe(F.col("prefix"))
    return student_prefixes.join(sections, "prefix").select(
        "section_id", "user_id", is_own_section.alias("own_section")
    )


def build_section_heatmap(insights: DataFrame) -> DataFrame:
    """Return each section's latest result as a percentage, numbered within its department."""
    sections = get_latest_sections(insights).withColumn(
        "focus_percent", round_half_up(F.col("focus_index") * 100)
    )
    display_columns = (
        "created_at",
        "mentor_id",
        "focus_percent",
        "trend",
        "reasons",
        "distribution",
    )
    department_window = SkewAwareWindow(
        checkpoint_frame(sections), ["department"], ["section_id"]
    )
    ranked = department_window.numbered("rank", "int")
    return ranked.selectExpr("section_id", "department", "rank", *display_columns)


def build_leaderboard(insights: DataFrame, count: int = 5) -> DataFrame:
    """Return the students with the highest current focus scores."""
    students = get_latest_per_key(insights, schemas.STUDENT, "user_id", "focus_score")
    return top_n(students, student_rank_order(), count).select(
        "rank", "user_id", ids.student_department().alias("department"), "focus_score"
    )


def get_top_department(insights: DataFrame) -> DataFrame:
    """Return one row: the department with the highest current index, or N/A if none has one."""
    return (
        get_latest_departments(insights)
        .filter("focus_index IS NOT NULL")
        .selectExpr(
            "coalesce(min_by(department, struct(-focus_index, department)), 'N/A') AS department",
            "max(focus_index) AS focus_index",
        )
    )


def build_department_overview(departments: DataFrame, insights: DataFrame) -> DataFrame:
    """Return the current focus index for each listed department, defaulting to 0."""
    return departments.join(
        get_latest_departments(insights), "department", "left"
    ).selectExpr(
        "department",
        "list_order",
        "coalesce(focus_index, 0D) AS focus_index",
        "created_at",
    )


def select_dashboard_insights(insights: DataFrame) -> DataFrame:
    """Select the subset of insights needed for rosters, heatmaps, rankings and alert feeds."""
    result_types = (schemas.STUDENT, schemas.SECTION, schemas.DEPARTMENT)
    alerts = filter_by_type(insights, schemas.MENTOR_ALERT)
    return union(
        newest_per_entity(insights.filter(F.col("type").isin(*result_types))),
        top_n_per_key(
            alerts, ["mentor_id"], newest_first_order("section"), MENTOR_ALERTS_SHOWN
        ),
    ).select(*schemas.INSIGHT)


def front_page(
    kpis: DataFrame, insights: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the entries for the four front page panels from the KPIs and the latest results."""
    kpis = checkpoint_frame(kpis)

    def build_panel(
        name: str, df: DataFrame, position_expr: str, label_expr: str, amount_expr: str
    ) -> DataFrame:
        entries = df.selectExpr(
            f"'{name}'", position_expr, label_expr, amount_expr
        ).toDF(*_FRONT_PAGE_SCHEMA)
        return conform_to_schema(entries, _FRONT_PAGE_SCHEMA)

    unpivoted_kpis = kpis.withColumn(
        "global_focus_index", round_half_up(F.col("global_focus_index"))
    ).selectExpr(
        """stack(3, 1, 'total_active', total_active,
                        2, 'global_focus_index', global_focus_index,
                        3, 'at_risk_count', at_risk_count) AS (place, label, amount)"""
    )
    overview = build_department_overview(departments, insights)
    return union(
        build_panel("kpi", unpivoted_kpis, "place", "label", "amount"),
        build_panel(
            "kpi", get_top_department(insights), "4", "department", "focus_index"
        ),
        build_panel("departments", overview, "list_order", "department", "focus_index"),
        build_panel(
            "leaders", build_leaderboard(insights), "rank", "user_id", "focus_score"
        ),
        build_panel("alerts", recent_alerts(insights), "rank", "message", "NULL"),
    ).withColumn("as_of", kpis.select("as_of").scalar())
