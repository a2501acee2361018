"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from classpulse.llm import queries
from classpulse.llm.components import connected_components
from classpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    estimate_jaccard,
    build_odd_sketches,
)
from classpulse.session import Workspace
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_words,
    generate_prose,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 100 * min(len(left), len(right)) >= 80 * max(len(left), len(right), 1):
            n_shared = len(left & right)
            if 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
                groups |= dict.fromkeys(
                    merged := groups[left_id] | groups[right_id], merged
                )
    return Counter(
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i, _ in rows
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_docs):
    expected = brute_force_groups(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 2
    )
    assert (
        Counter(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


def test_groups_exceeding_block_size_match_brute_force(spark, at_scale):
    base = generate_prose(1, 200)
    chain = [generate_prose(2, 200)]
    for step in range(25):
        chain.append(mutate_words(chain[-1], 1000 + step, 3))
    variants = [mutate_words(base, seed, 1 + seed % 6) for seed in range(70)]
    derived_variants = [mutate_words(variants[5], 500 + seed, 2) for seed in range(20)]
    boundary_cases = [list("abcdefgh"), list("abcdefghi"), list("abcdefg")]
    texts = [
        " ".join(words)
        for words in (*variants, *derived_variants, *chain, *boundary_cases)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *[texts[0].upper()] * 40,
    ]
    texts += [
        " ".join(mutate_words(generate_prose(3, 50_000), seed, 50)) for seed in range(2)
    ]
    random.Random(4).shuffle(texts)
    rows = [(n - 50, text) for n, text in enumerate(texts)]
    rows += rows[:5]
    groups = find_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(block_rows=8)
    )
    assert Counter(groups.collect()) == brute_force_groups(rows, 5)


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(generate_prose(5, 60))
    distinct_text = " ".join(generate_prose(6, 60))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
        (5, distinct_text),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, None, 3, 4, 5]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, 2**63, (2, 500, 160), np.uint64)
    for n_shared in (160, 152, 128):
        mixed = np.concatenate([left[:, :n_shared], right[:, n_shared:]], axis=1)
        estimates = estimate_jaccard(
            build_odd_sketches(left), build_odd_sketches(mixed), 160
        )
        assert np.abs(estimates - n_shared / 160).mean() < 0.015


def test_connected_components_of_path_and_star_graphs(spark, at_scale):
    path = random.Random(0).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    with Workspace(spark) as workspace:
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        assert sorted(roots.collect()) == [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in (*range(1001, 1300), 2000)),
        ]
