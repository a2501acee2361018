"""Removal of repeated passages against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from classpulse.llm import queries
from classpulse.llm.substring_dedup import remove_repeats, find_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_words,
    generate_prose,
    split_words,
)


def reference_substring_dedup(rows, ngram_size):
    def extract_ngrams(doc_id, words):
        starts = range(len(words) - ngram_size + 1 if doc_id is not None else 0)
        return [(pos, tuple(words[pos : pos + ngram_size])) for pos in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in extract_ngrams(doc_id, split_words(text)):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, ngram in extract_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in starts for offset in range(ngram_size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def test_query_matches_reference_on_sample(spark, sample_dir, sample_docs):
    expected = reference_substring_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 13
    )
    assert Counter(queries.repeated_passages(spark, sample_dir).collect()) == Counter(
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    )


@pytest.mark.parametrize("hash_bits", [64, 11])
def test_handles_branching_and_edge_cases_despite_hash_collisions(
    spark, at_scale, hash_bits
):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    texts += [
        " \n".join(mutate_words(generate_prose(1, 80), seed, seed % 4))
        for seed in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 300,
        "a " * 500,
        " ".join(generate_prose(1, 70_000)),
    ]
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    rows += [rows[70], (rows[71][0], texts[3]), (None, texts[60])]
    result = remove_repeats(make_documents(spark, rows), 4, hash_bits).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ) == Counter(reference_substring_dedup(rows, 4))
    assert sum(row.text is None for row in result) == 2


def test_repeated_spans_split_only_where_duplicates_diverge(spark):
    passage = [f"w{n}" for n in range(60)]
    texts = [["intro", *passage], [*passage, "end"], ["x", "y", *passage[:40], "z"]]
    docs = make_documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)], partitions=1
    )
    assert sorted(find_repeated_spans(docs).drop("version").collect()) == [
        (1, 0, 40, 0, 1),
        (1, 28, 32, 0, 29),
        (2, 2, 40, 0, 1),
    ]


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0
