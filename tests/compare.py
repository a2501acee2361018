"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from classpulse.plans import load_reference_sql
from classpulse.schemas import DATASETS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(load_reference_sql(query_name)).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding can't change the order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-11, abs_tol=1e-11)
    return first == second


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
