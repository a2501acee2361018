"""Output columns shared by the streaming and batch jobs."""

from pyspark.sql import DataFrame

from classpulse.operators.frames import union

FOCUS_RESULT_COLUMNS = (
    "type",
    "window_start",
    "window_end",
    "user_id",
    "section_id",
    "department",
    "mentor_id",
    "accuracy",
    "focus_score",
    "status",
    "focus_index",
    "distribution",
    "trend",
    "is_at_risk",
    "reasons",
    "severity",
    "message",
)

LEARNING_RESULT_COLUMNS = (
    "type",
    "user_id",
    "window_start",
    "window_end",
    "accuracy",
    "time_spent",
    "engagement_score",
    "weak_topic",
    "alert",
)


def combine_request_outcomes(published: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union published messages and quarantined requests into each request's outcome and event."""
    events = published.selectExpr(
        "*", "from_json(value, 'map<string,string>') AS event"
    )
    return union(
        events.selectExpr(
            "seq AS request_id",
            "'published' AS outcome",
            "ts",
            "event['user_id'] AS user_id",
            "event['timestamp'] AS stamped_at",
            "size(event) AS members",
            "value",
        ),
        rejected.selectExpr("request_id", "outcome"),
    )
