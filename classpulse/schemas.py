"""Schemas of the input datasets and published results."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

STUDENT = "STUDENT"
SECTION = "SECTION_ANALYTICS"
DEPARTMENT = "DEPARTMENT_ANALYTICS"
MENTOR_ALERT = "MENTOR_ALERT"
SUMMARY = "analytics"
ENGAGEMENT_ALERT = "alert"

FOCUS_TYPES = (STUDENT, SECTION, DEPARTMENT, MENTOR_ALERT)
LEARNING_TYPES = (SUMMARY, ENGAGEMENT_ALERT)

# The fields of each result type, in addition to `type`.
RESULT_FIELDS_BY_TYPE = {
    STUDENT: ("user_id", "accuracy", "focus_score", "status", "trend", "is_at_risk"),
    SECTION: (
        "section_id",
        "department",
        "mentor_id",
        "focus_index",
        "distribution",
        "trend",
        "reasons",
    ),
    DEPARTMENT: ("department", "focus_index"),
    MENTOR_ALERT: ("mentor_id", "severity", "message", "section"),
    SUMMARY: ("user_id", "accuracy", "time_spent", "engagement_score", "weak_topic"),
    ENGAGEMENT_ALERT: ("user_id", "alert"),
}

RESULT = {
    "type": "string",
    "user_id": "string",
    "section_id": "string",
    "department": "string",
    "mentor_id": "string",
    "accuracy": "double",
    "focus_index": "double",
    "focus_score": "int",
    "status": "string",
    "trend": "string",
    "is_at_risk": "boolean",
    "reasons": "array<string>",
    "severity": "string",
    "message": "string",
    "distribution": "struct<high:bigint,medium:bigint,low:bigint>",
    "section": "string",
    "time_spent": "bigint",
    "engagement_score": "bigint",
    "weak_topic": "string",
    "alert": "string",
}
WINDOW = {"window_start": "timestamp", "window_end": "timestamp"}
INSIGHT = {"insight_id": "bigint", "created_at": "timestamp", **RESULT}
STORED_INSIGHT = {**INSIGHT, **WINDOW}

MESSAGE = {"seq": "bigint", "ts": "timestamp", "value": "string"}
REJECTED_MESSAGE = {**MESSAGE, "reason": "string"}

FOCUS_EVENT = {
    "seq": "bigint",
    "ts": "timestamp",
    "user_id": "string",
    "department": "string",
    "year": "int",
    "section": "string",
    "mentor_id": "string",
    "time_spent": "bigint",
    "correct": "boolean",
}

# Default values for fields missing from an answer event.
FOCUS_DEFAULTS = {
    "user_id": "unknown",
    "department": "UNKNOWN",
    "year": 1,
    "section": "A",
    "mentor_id": "unknown",
    "time_spent": 0,
    "correct": False,
}

ACTIVITY_EVENT = {
    "seq": "bigint",
    "ts": "timestamp",
    "user_id": "string",
    "event_type": "string",
    "topic": "string",
    "is_correct": "boolean",
    "duration": "int",
}

ACTIVITY_REQUEST = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "auth_user_id": "string",
    "body": "string",
}

DATASETS = {
    "focus_events": FOCUS_EVENT,
    "focus_messages": MESSAGE,
    "activity_events": ACTIVITY_EVENT,
    "activity_messages": MESSAGE,
    "activity_requests": ACTIVITY_REQUEST,
    "result_messages": MESSAGE,
    "insights": INSIGHT,
    "accounts": {"user_id": "string", "username": "string", "points": "bigint"},
    "departments": {"department": "string", "list_order": "bigint"},
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def select_columns(columns: ColumnTypes, *names: str) -> dict[str, str]:
    """Return the schema of the named columns, in the order given."""
    return {name: columns[name] for name in names}
