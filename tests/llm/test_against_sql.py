"""Check that the deduplication queries match their reference SQL."""

import duckdb
import pytest

from classpulse.llm import plain_sql, queries
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_matches_reference_sql_on_sample_data(spark, tiny_dir, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{tiny_dir}/documents.parquet").create_view("documents")
    assert_tables_equal(query(spark, tiny_dir), connection.sql(sql).to_arrow_table())
