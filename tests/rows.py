"""Builders for small test inputs. Times are seconds since Monday, 6 January 2025, 00:00 UTC."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from classpulse.schemas import DATASETS, RESULT

START = datetime(2025, 1, 6, tzinfo=UTC)
DAY_SECONDS = 86_400

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    RESULT["reasons"]: pa.list_(pa.string()),
    RESULT["distribution"]: pa.struct(
        dict.fromkeys(("high", "medium", "low"), pa.int64())
    ),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_answer(
    seq: int, seconds: float, user_id: str, time_spent: int, correct: bool, **fields
) -> dict:
    """Build an answer event, deriving the class and mentor from the student's user ID."""
    department, year, section, _ = user_id.split("_")
    return {
        "seq": seq,
        "ts": timestamp_at(seconds),
        "user_id": user_id,
        "department": department,
        "year": int(year),
        "section": section,
        "mentor_id": f"mentor_{department}_{year}_{section}",
        "time_spent": time_spent,
        "correct": correct,
        **fields,
    }


def make_action(
    seq: int, seconds: float, user_id: str | None, event_type="page_view", **fields
) -> dict:
    return {
        "seq": seq,
        "ts": timestamp_at(seconds),
        "user_id": user_id,
        "event_type": event_type,
        **fields,
    }


def make_insight(
    insight_id: int, seconds: float, result_type: str | None, **fields
) -> dict:
    return {
        "insight_id": insight_id,
        "created_at": timestamp_at(seconds),
        "type": result_type,
        **fields,
    }


def to_message(event: dict) -> dict:
    """Serialise a typed event or insight as a raw message with a JSON payload."""
    seq, ts, *_ = event.values()
    payload = {
        name: value for name, value in list(event.items())[2:] if value is not None
    }
    return {"seq": seq, "ts": ts, "value": json.dumps(payload)}


def texts_to_messages(values: list[str | None]) -> list[dict]:
    return [
        {"seq": seq, "ts": timestamp_at(seq), "value": value}
        for seq, value in enumerate(values)
    ]


def table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in DATASETS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_inputs(data_dir: Path, **inputs: list[dict]) -> str:
    """Append one Parquet file to each named dataset and return the data directory path."""
    for name, rows in inputs.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table(name, rows), data_dir / f"{name}.parquet" / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (default: all) as sorted tuples, with timestamps as seconds since START."""
    selected_df = df.selectExpr(*columns or df.columns)
    return [
        tuple(
            (v - START).total_seconds() if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in collect_as_dicts(
            selected_df.coalesce(1).sortWithinPartitions(*selected_df.columns)
        )
    ]
