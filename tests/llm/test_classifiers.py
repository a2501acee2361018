"""Test quality and language classifiers on held-out data and against a brute-force reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classpulse.llm import language_id, quality_classifier, queries
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_quality_error_rates_on_held_out_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        (row.quality, row.predicted) for row in held_out_df.collect()
    )
    assert confusion_matrix[1, 0] <= 0.01 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.15 * confusion_matrix[0, 0]


def test_dual_coordinate_descent_maximises_margin():
    indices = [np.array([0])] * 4
    values = [np.array([x]) for x in (-3.0, -0.5, 0.5, 2.0)]
    labels = np.array([-1, -1, 1, 1])
    weights, bias = quality_classifier.dual_coordinate_descent(
        indices, values, labels, 100, 1e-6
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=1e-4)


def test_quality_model_trained_on_capped_sample_scores_edge_cases(spark):
    rows = [
        (100 + n, (" " if n % 3 else "!!! ").join(generate_prose(n, 50)))
        for n in range(90)
    ]
    labels = [(100 + n, int(n % 3 > 0)) for n in range(60)]
    labels += [labels[0], (101, 0), (0, None), (None, 1), (777, 1)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[0],
        (None, "no id"),
        (99, " ".join(generate_prose(0, 200_000))),
    ]
    docs = make_documents(spark, rows)
    model = quality_classifier.train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=30
    )
    scored = quality_classifier.score(docs, model).select("doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert scores[0] == scores[1] and scores[99] > 0.5
    assert all((scores[100 + n] > 0.5) == (n % 3 > 0) for n in range(90))


def test_quality_classifier_handles_empty_and_single_class_inputs(spark):
    docs = make_documents(spark, [(1, "text")])
    empty_df = make_documents(spark, [])
    model = quality_classifier.train(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert quality_classifier.score(docs, model).first().score == 0.5
    assert quality_classifier.score(empty_df, model).count() == 0
    model = quality_classifier.train(
        docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert quality_classifier.score(docs, model).first().score < 0.3


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    expected = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = queries.languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == expected[row.doc_id] for row in rows)
        >= 0.97 * len(rows)
        > 0
    )


def build_ngram_vocabulary(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], g))[:size]
        )
    }


def test_language_profile_distances_match_reference(spark, sample_docs):
    docs = sample_docs[:60]
    df = spark.createDataFrame(docs)
    result = language_id.identify_language(
        df, language_id.fit_language_profiles(df, 200), 50
    ).collect()
    profiles = {
        lang: build_ngram_vocabulary(
            [doc["text"] for doc in docs if doc["lang"] == lang], 200
        )
        for lang in {doc["lang"] for doc in docs}
    }
    for doc, row in zip(docs, result, strict=True):
        doc_profile = build_ngram_vocabulary([doc["text"]], 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 200
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        assert row == (
            doc["doc_id"],
            lang,
            pytest.approx(1 - distance / (200 * len(doc_profile))),
        )


def test_language_id_handles_edge_cases(spark):
    training_rows = [
        ("b", "same"),
        ("a", "same"),
        (None, "same"),
        ("c", None),
        ("d", "123"),
    ]
    profiles = language_id.fit_language_profiles(
        spark.createDataFrame(training_rows, "lang string, text string")
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "1 ½ !"),
        (3, "Same"),
        (3, "Same"),
        (None, "same " * 300_000),
    ]
    assert Counter(
        language_id.identify_language(make_documents(spark, rows), profiles).collect()
    ) == Counter(
        [
            (0, "und", 0),
            (1, "und", 0),
            (2, "und", 0),
            (3, "a", 1),
            (3, "a", 1),
            (None, "a", 1),
        ]
    )
    assert (
        language_id.identify_language(make_documents(spark, []), profiles).count() == 0
    )
    empty_profiles = language_id.fit_language_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    assert language_id.identify_language(
        make_documents(spark, [(1, "text")]), empty_profiles
    ).collect() == [(1, "und", 0)]


def test_max_features_limits_training_sample_size(spark):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'one two three', 'six ten twelve') AS text"
    )
    labels = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS quality")
    features_per_doc = len(
        quality_classifier.extract_ngram_features(pa.array(["one two three"]))[0]
    )
    row_capped = quality_classifier.train(docs, labels, max_rows=15)
    feature_capped = quality_classifier.train(
        docs, labels, max_features=15 * features_per_doc
    )
    assert row_capped.weights.any() and np.array_equal(
        row_capped.weights, feature_capped.weights
    )
    assert not np.array_equal(
        row_capped.weights, quality_classifier.train(docs, labels).weights
    )
