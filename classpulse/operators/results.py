"""A shared wide schema for all six result types, and its JSON serialization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.frames import conform_to_schema
from classpulse.schemas import (
    RESULT,
    RESULT_FIELDS_BY_TYPE,
    STORED_INSIGHT,
    WINDOW,
    to_ddl,
)

# These columns uniquely identify a computed result.
_NATURAL_KEY = (
    "type",
    "user_id",
    "section_id",
    "department",
    "section",
    "window_start",
)


def project_result_fields(results: DataFrame, result_types: Sequence[str]) -> DataFrame:
    """Select the fields of the given result types, nulling those that don't apply to a row's type.

    insight_id, created_at and the window columns are passed through if present.
    """
    types_by_field: dict[str, list[str]] = {}
    for result_type in result_types:
        for name in RESULT_FIELDS_BY_TYPE[result_type]:
            types_by_field.setdefault(name, []).append(f"'{result_type}'")
    field_exprs = (
        f"CAST(IF(type IN ({', '.join(quoted_types)}), {name}, NULL) AS {RESULT[name]}) AS {name}"
        for name, quoted_types in types_by_field.items()
    )
    passthrough_columns = [
        name
        for name in results.columns
        if name in ("insight_id", "created_at", *WINDOW)
    ]
    return results.selectExpr("type", *passthrough_columns, *field_exprs)


def to_results(aggregates: DataFrame, result_type: str) -> DataFrame:
    """Convert windowed aggregates to results of the given type."""
    return project_result_fields(
        aggregates.withColumn("type", F.lit(result_type)), [result_type]
    )


def to_insights(results: DataFrame) -> DataFrame:
    """Conform results to the stored insight schema, with a deterministic id and creation time."""
    return conform_to_schema(results, STORED_INSIGHT).withColumns(
        {
            "insight_id": F.expr(f"xxhash64({', '.join(_NATURAL_KEY)})"),
            "created_at": F.expr("window_end"),
            "is_at_risk": F.expr("coalesce(is_at_risk, false)"),
            "reasons": F.expr("coalesce(reasons, array())"),
        }
    )


def encode(
    insights: DataFrame, result_types: Sequence[str] = tuple(RESULT_FIELDS_BY_TYPE)
) -> DataFrame:
    """Serialize insights of the given types to JSON messages, each tagged with its type.

    Null fields are omitted, as is is_at_risk when false.
    """
    projected = project_result_fields(
        insights.filter(F.col("type").isin(*result_types)), result_types
    )
    fields_sql = ", ".join(
        "nullif(is_at_risk, false) AS is_at_risk" if name == "is_at_risk" else name
        for name in projected.columns
        if name not in ("insight_id", "created_at")
    )
    value_sql = f"to_json(struct({fields_sql}), map('ignoreNullFields', 'true', 'timeZone', 'UTC'))"
    return projected.selectExpr(
        "insight_id AS seq", "created_at AS ts", "type", f"{value_sql} AS value"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Deserialize messages written by `encode`. Use `conform_insights` for external messages."""
    result = F.from_json("value", to_ddl({**RESULT, **WINDOW}))
    return messages.select(F.inline(F.array(result)))


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten for reports: expand distribution to high, medium and low, and join reasons with |."""
    flatten_exprs = {
        "distribution": "distribution.*",
        "reasons": "concat_ws('|', reasons) AS reasons",
    }
    return results.selectExpr(
        *(flatten_exprs.get(name, name) for name in results.columns)
    )
