"""Synthetic texts and document builders for tests."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  we'll 'Re they'd've ''s 'l 'r x'v  \n\n done ",
    "ΟΔΟΣ İstanbul ǅ STRAẞE e\u0301 \u212b ＡＢ",
    "日本語のテキスト。👩\u200d👩\u200d👧 ٣٤ ½ 12345",
    "a\x00b\x1c\x85c\xa0d\u2028e\u3000f\ufeff",
    "<|endoftext|>x <|endoftext|><|startoftext|> <|endof<|endoftext|> <|ENDOFTEXT|>  <|end",
]


def make_documents(spark, rows, partitions=3):
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    for name in (
        "id",
        "row",
        "group",
        "words",
        "score",
        "kept",
        "version",
        "salt",
        "kind",
    ):
        table = table.append_column(name, pa.array(["extra"] * len(ids), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, length):
    """Return a reproducible list of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return [
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    ]


def mutate_words(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return words
