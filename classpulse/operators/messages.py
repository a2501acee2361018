"""Parse raw JSON messages into typed rows, on both batch and streaming DataFrames.

The `validate_*` functions keep every message and record any validation failure in `reason`, so
that a job can quarantine invalid messages and continue.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions.members import (
    JsonField,
    json_type,
    malformed_reason,
    passes_fast_validation,
    parse_all_json_fields,
    parse_json_fields,
    drop_json_fields,
)
from classpulse.functions.times import iso_millis
from classpulse.session import checkpoint_frame

# Maps each dashboard route to its focus result type.
ROUTES = {
    "students": schemas.STUDENT,
    "sections": schemas.SECTION,
    "departments": schemas.DEPARTMENT,
    "alerts": schemas.MENTOR_ALERT,
}

# Accepted values for a stored boolean field, quoted or unquoted.
_TRUE_STRINGS = ("true", "yes", "1")
_FALSE_STRINGS = ("false", "no", "0")

# Fields of a posted activity event that are set by the server.
_TRUSTED_FIELDS = ("user_id", "timestamp")


def validate_messages(
    messages: DataFrame, field_names: Iterable[str] = ()
) -> DataFrame:
    """Parse the given fields into `members`; set `reason` for messages that aren't JSON objects."""
    return parse_json_fields(messages, field_names).withColumn(
        "reason", malformed_reason()
    )


def validate_activity(messages: DataFrame) -> DataFrame:
    """Apply `validate_messages` and additionally require a user_id."""
    reason_sql = (
        f"coalesce(reason, IF({JsonField('user_id').present}, NULL, 'missing_user_id'))"
    )
    return validate_messages(messages, ["user_id"]).withColumn(
        "reason", F.expr(reason_sql)
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with their rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(*schemas.REJECTED_MESSAGE)


def find_malformed_answers(messages: DataFrame) -> DataFrame:
    """Return malformed answer messages with a reason. Only fast-validation failures are parsed."""
    return filter_rejected(
        validate_messages(messages.filter(~passes_fast_validation()))
    )


def find_rejected_answers(
    messages: DataFrame, should_reject: Column, reason: str
) -> DataFrame:
    """Like `find_malformed_answers`, but also reject other matching messages with `reason`."""
    candidates = validate_messages(
        messages.filter(should_reject | ~passes_fast_validation())
    )
    return filter_rejected(
        candidates.withColumn(
            "reason", F.coalesce("reason", F.when(should_reject, reason))
        )
    )


def find_malformed_activity(messages: DataFrame) -> DataFrame:
    """Return invalid activity messages with a reason. Only fast-validation failures are parsed."""
    return filter_rejected(
        validate_activity(messages.filter(~passes_fast_validation("user_id")))
    )


def _parse_events(
    messages: DataFrame, columns: schemas.ColumnTypes, filter_sql: str = "true"
) -> DataFrame:
    field_names = [name for name in columns if name not in schemas.MESSAGE]
    cast_exprs = (
        f"{JsonField(name).coerced(columns[name])} AS {name}" for name in field_names
    )
    parsed = parse_json_fields(messages, field_names).filter(
        f"members IS NOT NULL AND {filter_sql}"
    )
    return parsed.selectExpr("seq", "ts", *cast_exprs)


def parse_focus_events(messages: DataFrame) -> DataFrame:
    """Parse each JSON object as an answer event, coercing types and defaulting missing fields."""
    return _parse_events(messages, schemas.FOCUS_EVENT).fillna(schemas.FOCUS_DEFAULTS)


def parse_activity_events(messages: DataFrame) -> DataFrame:
    """Parse JSON objects with a user_id as activity events, using record time, not payload time."""
    events = _parse_events(
        messages, schemas.ACTIVITY_EVENT, JsonField("user_id").present
    )
    return events.fillna({"event_type": "", "is_correct": False})


def _cast_field_sql(field: JsonField, data_type: str) -> str:
    """Build SQL that casts a result field to its stored type, or to null if incompatible."""
    if data_type == "string":
        return f"IF({field.is_nested}, NULL, {field.written})"
    if data_type == "boolean":
        return f"coalesce({field.raw} IN {_TRUE_STRINGS}, false)"
    if data_type == "timestamp":
        return f"try_cast({field.raw} AS timestamp)"
    if data_type.startswith("array"):
        singleton_array = f"array_compact(array({field.raw}))"
        return f"coalesce(from_json({field.raw}, '{data_type}'), {singleton_array})"
    if data_type.startswith("struct"):
        string_struct = (
            f"from_json({field.raw}, '{data_type.replace('bigint', 'string')}')"
        )
        field_names = re.findall(r"(\w+):bigint", data_type)
        casts_sql = ", ".join(
            f"{JsonField(name, 'texts').number('bigint')} AS {name}"
            for name in field_names
        )
        return f"transform(array({string_struct}), texts -> IF(texts IS NULL, NULL, struct({casts_sql})))[0]"
    return field.number(data_type)


def _type_mismatch_sql(field: JsonField, data_type: str) -> str:
    """Build a SQL predicate that is true if a result field is incompatible with its column type."""
    if data_type == "string":
        return field.is_nested
    if data_type == "boolean":
        return f"{field.raw} NOT IN {('', *_TRUE_STRINGS, *_FALSE_STRINGS)}"
    if data_type in ("int", "bigint", "double"):
        return f"{field.raw} != '' AND NOT {field.is_numeric}"
    return "false"


def validate_results(messages: DataFrame) -> DataFrame:
    """Cast each result to the insight schema, recording any validation failure in `reason`.

    Unknown fields are dropped and unknown result types are kept. insight_id is the message's seq
    and created_at is its record timestamp.
    """
    columns = {**schemas.RESULT, **schemas.WINDOW}
    mismatch_clauses = " ".join(
        f"WHEN {_type_mismatch_sql(JsonField(name), data_type)} THEN 'bad_{name}'"
        for name, data_type in columns.items()
    )
    return validate_messages(messages, columns).selectExpr(
        *schemas.MESSAGE,
        f"CASE WHEN members IS NULL THEN reason {mismatch_clauses} END AS reason",
        "seq AS insight_id",
        "ts AS created_at",
        *(
            f"{_cast_field_sql(JsonField(name), data_type)} AS {name}"
            for name, data_type in columns.items()
        ),
    )


def conform_insights(messages: DataFrame) -> DataFrame:
    """Return the valid results, conformed to the stored insight schema."""
    return filter_valid(validate_results(messages)).selectExpr(*schemas.STORED_INSIGHT)


def _routed_field_sql(name: str) -> str:
    """Build SQL to cast a routed field. Ints widen to double; booleans in string fields are null."""
    field = JsonField(name)
    data_type = schemas.RESULT[name]
    if data_type == "string":
        return f"IF({field.is_boolean}, NULL, {_cast_field_sql(field, data_type)}) AS {name}"
    return f"{_cast_field_sql(field, 'double' if data_type == 'int' else data_type)} AS {name}"


def parse_focus_results(messages: DataFrame) -> DataFrame:
    """Parse messages of the four focus types into typed rows. Incompatible fields become null."""
    field_names = sorted(
        {
            name
            for focus_type in schemas.FOCUS_TYPES
            for name in schemas.RESULT_FIELDS_BY_TYPE[focus_type]
        }
    )
    return (
        parse_json_fields(messages, ["type", *field_names])
        .withColumn("type", F.expr(JsonField("type").raw))
        .filter(F.col("type").isin(*schemas.FOCUS_TYPES))
        .selectExpr("seq", "ts", "type", *map(_routed_field_sql, field_names))
    )


def enrich_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `outcome` and, if it is published, the event's JSON as `value`.

    The event is the original body text with the authenticated user_id and receive timestamp
    prepended. Client-supplied values for either are removed. A missing body is treated as an
    empty object.
    """
    bodies = requests.withColumn("value", F.expr("coalesce(nullif(body, ''), '{}')"))
    sanitized_body = F.when(F.isnotnull("members"), drop_json_fields(*_TRUSTED_FIELDS))
    server_fields = F.struct(
        F.col("auth_user_id").alias("user_id"),
        iso_millis("received_at").alias("timestamp"),
    )
    outcome_sql = """CASE WHEN own IS NULL THEN 'bad_body'
                      WHEN auth_user_id IS NULL THEN 'unauthorized'
                      ELSE 'published' END"""
    # Merge the two JSON objects by dropping the first's closing and the second's opening brace.
    event_sql = """concat(left(stamp, length(stamp) - 1),
                      IF(contains(own, '"'), ',', ''),
                      substring(own, instr(own, '{') + 1))"""
    return (
        parse_json_fields(bodies, _TRUSTED_FIELDS)
        .withColumns({"own": sanitized_body, "stamp": F.to_json(server_fields)})
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumn("value", F.expr(f"IF(outcome = 'published', {event_sql}, NULL)"))
        .selectExpr(*requests.columns, "outcome", "value")
    )


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field and JSON type, per `source`.

    A null sentinel entry is appended to every object. Its count gives the total per source, so
    the messages are parsed only once.
    """
    counts = (
        parse_all_json_fields(messages)
        .filter("members IS NOT NULL")
        .selectExpr(
            "source", "ts", "explode(array_append(map_entries(members), NULL)) AS entry"
        )
        .groupBy(
            "source",
            F.expr("entry.key AS member"),
            F.expr(f"{json_type('entry.value')} AS json_type"),
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(ts) AS first_seen"),
            F.expr("max(ts) AS last_seen"),
        )
    )
    counts = checkpoint_frame(counts)
    # Safe to broadcast: one row per source.
    totals = F.broadcast(
        counts.filter("member IS NULL").selectExpr("source", "messages AS total")
    )
    return (
        counts.filter("member IS NOT NULL")
        .join(totals, "source")
        .withColumn("share", F.expr("messages / total"))
        .selectExpr(
            "source",
            "member",
            "json_type",
            "messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )
