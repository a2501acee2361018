"""Test detection of verbatim and perturbed benchmark items injected into clean documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classpulse.llm import latent_space, queries
from classpulse.llm.decontamination import (
    SearchConfig,
    find_benchmark_matches,
    weighted_lcs,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_words,
    generate_prose,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    prefixes = [" ".join(item.split()[:8]) for item in items]
    texts = {doc["doc_id"]: " ".join(doc["text"].split()) for doc in sample_docs}
    expected = {
        doc_id: any(prefix in text for prefix in prefixes)
        for doc_id, text in texts.items()
    }
    flags = queries.contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert dict(flags.collect()) == expected and any(expected.values())


def test_recall_of_perturbed_items_in_low_rank_space(spark, large_dir, sample_docs):
    benchmark = spark.read.parquet(f"{large_dir}/benchmark.parquet")
    rng, injected, rows = random.Random(0), {}, []
    for doc, (item_id, item) in zip(sample_docs, benchmark.collect() * 3):
        words, doc_words, variant = item.split(), doc["text"].split(), len(rows) // 200
        variants = [
            words,
            item.upper().replace(",", "").split(),
            mutate_words(words, 1, len(words) // 5),
        ]
        pos = rng.randrange(len(doc_words) + 1)
        rows.append(
            (len(rows), " ".join(doc_words[:pos] + variants[variant] + doc_words[pos:]))
        )
        injected[rows[-1][0], item_id] = variant
    matches = {
        row[:2]
        for row in find_benchmark_matches(
            make_documents(spark, rows), benchmark
        ).collect()
    }
    missed = Counter(
        variant for pair, variant in injected.items() if pair not in matches
    )
    assert missed[0] == missed[1] == 0 and missed[2] <= 10


def test_partial_overlap_matches_only_when_answer_is_present(spark):
    question = [f"q{n}" for n in range(20)]
    partial_text = " ".join(
        word if n % 5 < 3 and n < 17 else "other" for n, word in enumerate(question)
    )
    items = [(7, " ".join(question), "forty two")]
    benchmark = spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    rows = [
        (1, f"{partial_text} Forty-two!"),
        (2, partial_text),
        (3, " ".join(reversed(question)) + " forty two"),
    ]
    rows += [(10 + n, " ".join(generate_prose(n, 300))) for n in range(50)]
    matches = find_benchmark_matches(make_documents(spark, rows), benchmark)
    assert matches.select("doc_id", "item_id", "has_answer").collect() == [(1, 7, True)]


def test_handles_edge_cases_with_multi_block_benchmark(spark, at_scale):
    items = [" ".join(generate_prose(seed, 40)) for seed in range(3)] + [
        "日本語の試験問題はここにあります"
    ]
    benchmark_rows = [
        *enumerate(items),
        (9, items[0]),
        (0, items[0]),
        (5, None),
        (6, ""),
        (None, "one"),
    ]
    benchmark = spark.createDataFrame(benchmark_rows, ITEMS_SCHEMA)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, items[0]),
        (20, items[0]),
        (None, items[1]),
    ]
    rows += [
        (21, " ".join([*generate_prose(9, 100_000), items[2]])),
        (22, f"前文。{items[3]}。"),
    ]
    flags = flag_contaminated(
        make_documents(spark, rows), benchmark, SearchConfig(block_bytes=600)
    ).collect()
    assert len(flags) == len(rows)
    assert sorted(
        (row.doc_id, row.item_id, row.overlap) for row in flags if row.contaminated
    ) == [
        (20, 0, 1.0),
        (20, 0, 1.0),
        (21, 2, 1.0),
        (22, 3, 1.0),
    ]


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "some text")])
    assert (
        drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).collect()
        == docs.collect()
    )
    benchmark = spark.createDataFrame(
        [(1, " ".join(generate_prose(1, 30)))], ITEMS_SCHEMA
    )
    assert flag_contaminated(make_documents(spark, []), benchmark).count() == 0


def test_randomised_basis_spans_exact_svd_subspace(spark):
    texts = [
        " ".join(generate_prose(seed % 7, 32)[: 10 + seed % 20]) for seed in range(60)
    ]
    df = make_documents(spark, list(enumerate(texts))).select("text")
    passages = latent_space.Passages.of(
        *latent_space.hash_normalised_words(pa.array(texts)), 32, 32
    )
    idf = latent_space.compute_idf(df, 32)
    vectoriser = latent_space.TfidfVectoriser(idf, passages.counts.columns)
    tfidf_matrix = vectoriser.rows(passages)
    dense = tfidf_matrix.times(np.eye(vectoriser.n_columns, dtype=np.float32))
    assert np.linalg.norm(dense, axis=1) == pytest.approx(1, abs=1e-5)
    basis = latent_space.fit_latent_basis(
        df, tfidf_matrix, vectoriser, 32, rank=7, passes=3
    )
    assert np.linalg.svd(np.linalg.svd(dense)[2][:7] @ basis)[1].min() > 0.99


def test_weighted_lcs_respects_order_and_weights():
    item = np.array([1, 2, 3, 4])
    text = np.array([4, 1, 9, 2, 2, 3])
    assert weighted_lcs(item, np.ones(4), text) == 3
    assert weighted_lcs(item, np.array([1, 1, 1, 5]), text) == 5
