"""Test quality metrics against a Python reference, and thresholds per language and source."""

import random
from collections import Counter

import pytest

from classpulse.llm import queries
from classpulse.llm.quality_rules import (
    apply_rules,
    build_quantile_sketches,
    compute_text_counts,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, split_words

SCHEMA = "doc_id long, text string, lang string, source string, words int, kept int, group int"


def reference_quality_metrics(doc_id, text):
    words = split_words(text := text or "")
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        base_failed,
    )


def collect_rule_results(spark, rows):
    return apply_rules(
        spark.createDataFrame([(*row, 0, 0, 0) for row in rows], SCHEMA)
    ).collect()


def test_query_matches_reference_metrics_and_labels_on_sample(
    spark, sample_dir, sample_docs
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row[:7] for row in rows} == {
        reference_quality_metrics(d["doc_id"], d["text"]) for d in sample_docs
    }
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet").drop("toxic").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randrange(200))) for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        " ".join(generate_prose(1, 150_000)),
        "x " * 100_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    result = collect_rule_results(spark, [(*row, None, None) for row in rows])
    assert Counter(row[:7] for row in result) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_thresholds_adapt_per_source_with_fallback_for_small_groups(spark, at_scale):
    def make_text(seed, suffix=""):
        return " ".join(word + suffix for word in generate_prose(seed, 80))

    rows = [(n, make_text(n), "en", "news") for n in range(200)]
    rows += [(200 + n, make_text(n, "#"), "en", "code") for n in range(40)]
    outlier_groups = [("en", "news"), ("en", "tiny"), ("xx", "code"), (None, None)]
    rows += [
        (900 + n, make_text(n, "#"), *group) for n, group in enumerate(outlier_groups)
    ]
    rejected = {
        row.doc_id: row.reasons
        for row in collect_rule_results(spark, rows)
        if not row.kept
    }
    assert rejected == dict.fromkeys(range(900, 904), ["symbols"])


def test_empty_input(spark):
    assert collect_rule_results(spark, []) == []


def test_merged_quantile_sketches_stay_within_relative_error(
    spark, sample_dir, sample_docs
):
    counts = compute_text_counts(
        spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(5)
    )
    values_by_group = {}
    for row in (
        build_quantile_sketches(counts, 0.01).filter("signal = 'word_length'").collect()
    ):
        values_by_group.setdefault(bytes(row.group), []).extend([row.value] * row.n)
    doc_words = [split_words(doc["text"]) for doc in sample_docs]
    expected = sorted(sum(map(len, words)) / len(words) for words in doc_words)
    assert sorted(max(values_by_group.values(), key=len)) == pytest.approx(
        expected, rel=0.0101
    )
