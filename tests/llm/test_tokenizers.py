"""Test token counting and BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from classpulse.llm import bpe, queries
from classpulse.llm.token_counts import count_tokens_per_text, count_tokens
from classpulse.llm.transducer import CountingTransducer
from classpulse.llm.vocabulary import (
    character_kinds,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents

BYTES = queries.BYTE_TOKENIZER
WORDS = queries.WORD_TOKENIZER


def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, texts):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def hard_texts():
    rng = random.Random(1)
    fragments = [
        *"'''  \n\tstrevmldS1é!Σ\xa0",
        "the",
        "<|endoftext|>",
        "<|",
        "ing",
        "aa",
        "\u0301",
    ]
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 7),
        *range(0xE000, 0x20000, 3),
    ]
    return [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
        *(
            "".join(f"a{chr(p)}'s" for p in code_points[n : n + 50])
            for n in range(0, len(code_points), 50)
        ),
        *(
            prefix + unit * 1500
            for prefix in ("", "x", " b")
            for unit in ("a", " ", "-", "ab", "0")
        ),
        "".join(rng.choices("abcdefgh", k=5000)),
    ]


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(
        read_vocabulary(resolve_tokenizer_path(BYTES)), character_kinds()
    )


@pytest.mark.parametrize("chunk_chars", [3, 37, 256])
def test_token_counts_are_independent_of_chunk_boundaries(
    machine, hard_texts, chunk_chars
):
    expected = [len(ids) for ids in reference_token_ids(BYTES, hard_texts)]
    assert count_tokens_per_text(machine, hard_texts, chunk_chars).tolist() == expected


def test_token_counts_are_unchanged_after_clearing_transducer_cache(
    machine, hard_texts
):
    expected = count_tokens_per_text(machine, hard_texts[:200], 16).tolist()
    machine.forget()
    assert count_tokens_per_text(machine, hard_texts[:200], 16).tolist() == expected


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encode_and_decode_match_reference_tokenizer(hard_texts, name):
    codec = bpe.load_codec(resolve_tokenizer_path(name))
    expected = reference_token_ids(name, hard_texts)
    ids = codec.encode(hard_texts)
    assert [t for t, a, b in zip(hard_texts, ids.to_pylist(), expected) if a != b] == []
    decoded = load_reference_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )
    assert codec.decode(ids).to_pylist() == decoded
    assert codec.encode(["", ""]).to_pylist() == [[], []]
    edge_case_ids = pa.array([None, [], [None, -1, 10**6]], pa.list_(pa.int32()))
    assert codec.decode(edge_case_ids).to_pylist() == ["", "", ""]


def test_queries_match_reference_on_sample(spark, sample_dir, sample_docs):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [doc["text"] for doc in sample_docs]
    decode = load_reference_tokenizer(WORDS).decode
    assert set(queries.token_counts(spark, sample_dir).collect()) == {
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        for doc, ids in zip(sample_docs, reference_token_ids(BYTES, texts))
    }
    assert set(queries.bpe_round_trip(spark, sample_dir).collect()) == {
        (
            doc["doc_id"],
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(decode(ids, False)),
        )
        for doc, ids in zip(sample_docs, reference_token_ids(WORDS, texts))
    }


def test_token_counts_and_round_trip_handle_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (99, "a long text. " * 200_000),
    ]
    docs = make_documents(spark, rows)
    path = resolve_tokenizer_path(BYTES)
    assert Counter(count_tokens(docs, path).collect()) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(BYTES, [text for _, text in rows])
        )
    )
    decoded_df = bpe.decode(bpe.encode(docs, path), path)
    assert Counter(decoded_df.collect()) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_input(spark):
    docs = make_documents(spark, [])
    path = resolve_tokenizer_path(BYTES)
    assert count_tokens(docs, path).count() == bpe.encode(docs, path, True).count() == 0


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(load_reference_tokenizer(BYTES).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary(str(tmp_path / "other.json"))
