"""Test that queries return one row per document when every text is null or empty."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classpulse.llm import queries


@pytest.fixture(scope="module")
def wordless_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wordless")
    nulls = pa.nulls(2, pa.string())
    tables = {
        "documents": {
            "doc_id": [1, 2],
            "text": [None, ""],
            "lang": ["en", None],
            "source": nulls,
        },
        "labels": {"doc_id": [1, 2], "quality": [0, 1]},
        "benchmark": {
            "item_id": [1],
            "text": ["a made-up item of more than five words"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        (queries.token_counts, "n_tokens", 0),
        (queries.bpe_round_trip, "n_tokens", 0),
        (queries.pii_surrogates, "n_replaced", 0),
        (queries.quality_scores, "score", 0.5),
        (queries.contamination, "contaminated", False),
        (queries.languages, "lang_pred", "und"),
        (queries.near_duplicate_groups, "kept", True),
        (queries.quality_verdicts, "kept", False),
        (queries.repeated_passages, "n_words", 0),
    ],
)
def test_returns_one_row_per_document(spark, wordless_dir, query, column, value):
    rows = query(spark, wordless_dir).collect()
    assert sorted((row.doc_id, row[column]) for row in rows) == [(1, value), (2, value)]
