"""Lookups by id. Each pushes its filter down to the scan and computes only that id's result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.operators import dashboard
from classpulse.operators.frames import last_per_key, conform_to_schema, top_n
from classpulse.operators.insights import STORED_ORDER, filter_by_type, scan
from classpulse.operators.learning import with_recommendation
from classpulse.operators.sequences import SkewAwareWindow

LOOKUP_RESULT_SCHEMA = {
    "route": "string",
    "lookup_id": "string",
    "rank": "int",
    **schemas.INSIGHT,
    "recommendation": "string",
}


def _look_up_department(insights: DataFrame, name: str) -> DataFrame:
    sections = scan(insights, {"type": schemas.SECTION, "department": name})
    return top_n(
        sections, dashboard.newest_first_order("section_id"), dashboard.SECTIONS_SHOWN
    )


def _look_up_mentor(insights: DataFrame, mentor_id: str) -> DataFrame:
    alerts = scan(insights, {"type": schemas.MENTOR_ALERT, "mentor_id": mentor_id})
    return top_n(
        alerts, dashboard.newest_first_order("section"), dashboard.MENTOR_ALERTS_SHOWN
    )


def _look_up_section(insights: DataFrame, section_id: str) -> DataFrame:
    in_section = F.col("user_id").startswith(ids.section_prefix(F.lit(section_id)))
    results = filter_by_type(insights, schemas.STUDENT).filter(in_section)
    students = last_per_key(results, ["user_id"], STORED_ORDER)
    return SkewAwareWindow(students, ["type"], dashboard.student_rank_order()).numbered(
        "rank"
    )


def _look_up_user(insights: DataFrame, user_id: str) -> DataFrame:
    return top_n(
        scan(insights, {"user_id": user_id}),
        list(map(F.desc, dashboard.USER_INSIGHT_ORDER)),
        1,
    )


def _look_up_recommendation(insights: DataFrame, user_id: str) -> DataFrame:
    summaries = scan(insights, {"type": schemas.SUMMARY, "user_id": user_id})
    latest_summary = summaries.agg(
        F.max_by(F.struct("*"), F.struct(*STORED_ORDER)).alias("summary")
    )
    return with_recommendation(latest_summary.selectExpr("summary.*", "1 AS rank"))


ROUTES = {
    "department": _look_up_department,
    "mentor": _look_up_mentor,
    "section": _look_up_section,
    "user": _look_up_user,
    "recommendation": _look_up_recommendation,
}


def look_up(insights: DataFrame, route: str, lookup_id: str) -> DataFrame:
    """Return the ranked insights for a route and id.

    Depending on the route, these are a department's latest section results, a mentor's latest
    alerts, the latest result for each student whose id has the section's prefix, a user's latest
    result, or a user's recommendation, which is returned even if the user has no summary.
    """
    request_columns = {"route": F.lit(route), "lookup_id": F.lit(lookup_id)}
    return conform_to_schema(
        ROUTES[route](insights, lookup_id).withColumns(request_columns),
        LOOKUP_RESULT_SCHEMA,
    )
