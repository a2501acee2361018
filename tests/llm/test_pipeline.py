"""Test the corpus pipeline end to end on synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from classpulse.llm.queries import WORD_TOKENIZER
from classpulse.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, mutate_words, generate_prose

SCHEMAS = {
    "documents": pa.struct({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.struct({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.struct({"item_id": pa.int64(), "text": pa.string()}),
}


def write_data_dir(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_struct_array(pa.array(tables.get(name, []), schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [(n, " ".join(generate_prose(n, 150))) for n in range(60)]
    low_quality = [
        (100 + n, "### ".join(generate_prose(100 + n, 150))) for n in range(30)
    ]
    duplicates = [
        (200, clean[1][1]),
        (201, " ".join(mutate_words(generate_prose(2, 150), 0, 1))),
        clean[3],
    ]
    benchmark_item = " ".join(generate_prose(300, 30))
    email = "someone@mail.example.com"
    contaminated_doc = (300, f"{' '.join(generate_prose(301, 100))} {benchmark_item}")
    pii_doc = (400, f"{' '.join(generate_prose(400, 100))} {email}")
    edge_cases = [(500 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    data_dir = write_data_dir(
        tmp_path,
        documents=[
            *clean,
            *low_quality,
            *duplicates,
            contaminated_doc,
            pii_doc,
            *edge_cases,
        ],
        labels=[*((n, 1) for n in range(40)), *((100 + n, 0) for n in range(20))],
        benchmark=[(0, benchmark_item)],
    )
    rows = corpus_pipeline.run(spark, data_dir).filter("doc_id < 500").collect()
    assert sorted(row.doc_id for row in rows) == [*range(60), 400]
    token_ids = {row.doc_id: row.token_ids for row in rows}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert all(
        token_ids[doc_id] == tokenizer.encode(text).ids for doc_id, text in clean
    )
    assert "@" in tokenizer.decode(
        token_ids[400]
    ) and "someone" not in tokenizer.decode(token_ids[400])


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).count() == 0
