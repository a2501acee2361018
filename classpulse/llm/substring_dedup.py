"""Deduplicate passages across documents by compacting a de Bruijn graph.

Each k-word window is an edge from its first k - 1 words to its last k - 1. A repeated edge is
identified by its location in the earlier (source) document and coloured by the set of copies that
contain it. A node is nonbranching if its incoming and outgoing edges have the same colour. Joins
merge edges across all such nodes, so a passage becomes a single path regardless of its length or
number of copies.

Edges are matched by hash, so each copy of a path is then verified against the words at its source
location. If verification fails, the copy's windows are rechecked by exact text match.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    slices,
    to_utf8_buffer,
)
from classpulse.llm.frames import select_id_and_text, skew_safe_left_join, split_words
from classpulse.llm.repeated_edges import find_repeated_edges
from classpulse.session import Workspace, written

_SOURCE_COLUMNS = ["source_id", "source_position"]
_SPAN_COLUMNS = ["doc_id", "position", "length"]
_VERIFIED_COLUMNS = ["doc_id", "version", "position", "length", *_SOURCE_COLUMNS]


def compact_paths(repeats: DataFrame, k: int) -> DataFrame:
    """Return the source location and `length` in words of each maximal nonbranching path."""
    copy_hash = F.xxhash64("doc_id", F.col("position") - F.col("source_position"))
    colour = F.xxhash64(
        F.count("*"), F.bit_xor(copy_hash), F.sum(F.shiftright(copy_hash, 40))
    )
    edges = repeats.groupBy(*_SOURCE_COLUMNS).agg(colour.alias("colour"))
    position = F.col("source_position")
    outgoing = edges.select(
        "source_id", position.alias("node"), F.col("colour").alias("leaving")
    )
    incoming = edges.select(
        "source_id", (position + 1).alias("node"), F.col("colour").alias("arriving")
    )
    junctions = outgoing.join(incoming, ["source_id", "node"], "full").filter(
        "not (leaving <=> arriving)"
    )
    # Window partitions are bounded: a source has at most one junction per word, regardless of copy count.
    end = F.lead("node").over(Window.partitionBy("source_id").orderBy("node"))
    return (
        junctions.withColumn("length", end - F.col("node") + k - 1)
        .filter("leaving is not null")
        .select("source_id", F.col("node").alias("source_position"), "length")
    )


def _with_ranges(
    docs: DataFrame, spans: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    ranges = F.collect_set(F.struct("position", "length")).alias("ranges")
    return docs.join(
        spans.groupBy(*join_keys).agg(ranges).hint("shuffle_hash"), join_keys, how
    )


def _compute_span_digests(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute a digest of each distinct span's words from the document text."""
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in _VERIFIED_COLUMNS[:4]),
            ("digest", pa.binary()),
        ]
    )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = batch["ranges"].value_lengths().to_numpy()
            row_indices = np.repeat(np.arange(len(counts)), counts)
            positions, lengths = batch["ranges"].flatten().flatten()
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            words = [text.split() for text in texts]
            digests = [
                hashlib.blake2b(
                    b" ".join(words[row][pos : pos + n]), digest_size=12
                ).digest()
                for row, pos, n in zip(
                    row_indices.tolist(), positions.tolist(), lengths.tolist()
                )
            ]
            key_cols = [batch[name].take(row_indices) for name in ("doc_id", "version")]
            yield pa.record_batch(
                [*key_cols, positions, lengths, digests], schema=schema
            )

    return _with_ranges(docs, spans, ["doc_id"], "inner").mapInArrow(
        hash_spans,
        "doc_id long, version long, position long, length long, digest binary",
    )


def _verify_windows_by_text(
    docs: DataFrame, unverified_spans: DataFrame, k: int
) -> DataFrame:
    """Return the windows in `unverified_spans` that have an exact match in an earlier document."""
    words = F.col("words")
    first_words = F.slice(words, 1, F.greatest(F.size(words) - k + 1, F.lit(0)))
    window_texts = F.transform(
        first_words, lambda _, pos: F.array_join(F.slice(words, pos + 1, k), " ")
    )

    def explode_windows(df: DataFrame) -> DataFrame:
        with_words = df.withColumn("words", split_words(F.col("text"))).drop("text")
        return with_words.select(
            "*", F.posexplode(window_texts).alias("position", "window")
        ).drop("words")

    def contains_window(span):
        return F.col("position").between(
            span["position"], span["position"] + span["length"] - k
        )

    candidates = explode_windows(
        _with_ranges(docs, unverified_spans, ["doc_id", "version"], "inner")
    )
    candidates = candidates.filter(F.exists("ranges", contains_window)).drop("ranges")
    source = F.struct(
        F.col("doc_id").alias(_SOURCE_COLUMNS[0]),
        F.col("position").alias(_SOURCE_COLUMNS[1]),
    )
    sources = (
        explode_windows(docs)
        .join(candidates.select("window").distinct(), "window", "left_semi")
        .groupBy("window")
        .agg(F.min(source).alias("source"))
        .select("window", "source.*")
    )
    return (
        skew_safe_left_join(
            candidates, sources, ["window"], "doc_id", may_broadcast=False
        )
        .filter("source_id < doc_id")
        .withColumn("length", F.lit(k))
        .select(*_VERIFIED_COLUMNS)
    )


def _with_text_version(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("version", F.xxhash64("text"))


def find_repeated_spans(docs: DataFrame, k: int = 13, hash_bits: int = 64) -> DataFrame:
    """Return spans covering every k-word window that also occurs in a document with a lower id.

    Each span has a doc_id, version (a hash of the document text), position and length in words,
    and the source_id and source_position of its match. Spans may overlap. Lowering `hash_bits`
    reduces shuffle size but makes more spans fail verification; it doesn't change which words
    are covered.
    """
    docs = _with_text_version(docs).dropna(subset=["doc_id", "text"])
    with Workspace(docs.sparkSession) as workspace:
        repeats = workspace.write(
            find_repeated_edges(docs.drop("version"), k, hash_bits)
        )
        paths = workspace.write(compact_paths(repeats, k))
        # A copy containing a path's first edge contains the whole path. Per-slice deduplication
        # limits join skew: a source has at most one copy per slice, or one slice's worth of copies.
        spans = workspace.write(repeats.join(paths, _SOURCE_COLUMNS))
        workspace.drop(repeats)
        digests = workspace.write(
            _compute_span_digests(docs, spans.select(*_SPAN_COLUMNS).union(paths))
        )
        source_digests = digests.select(*_SPAN_COLUMNS, "digest", F.lit(True))
        source_digests = source_digests.toDF(
            *_SOURCE_COLUMNS, "length", "digest", "is_verified"
        )
        checked_spans = written(
            spans.join(digests, _SPAN_COLUMNS)
            .join(source_digests, [*_SOURCE_COLUMNS, "length", "digest"], "left")
            .select(*_VERIFIED_COLUMNS, "is_verified")
        )
    verified_spans = checked_spans.filter("is_verified").select(*_VERIFIED_COLUMNS)
    unverified_spans = checked_spans.filter("is_verified is null")
    if unverified_spans.count():
        return verified_spans.union(
            written(_verify_windows_by_text(docs, unverified_spans, k))
        )
    return verified_spans


def _build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    depth_deltas = np.zeros(size + 1, np.int32)
    np.add.at(depth_deltas, starts, np.int32(1))
    np.add.at(depth_deltas, ends, np.int32(-1))
    return np.cumsum(depth_deltas[:-1], dtype=np.int32) > 0


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    bounds = to_utf8_buffer(batch["text"])[1]
    counts = batch["ranges"].value_lengths().fill_null(0).to_numpy()
    positions, lengths = (
        field.to_numpy() for field in batch["ranges"].flatten().flatten()
    )
    span_starts = np.repeat(words.offsets[:-1], counts) + positions
    removed_indices = np.flatnonzero(
        _build_coverage_mask(len(words.starts), span_starts, span_starts + lengths)
    )
    removed_offsets = np.searchsorted(removed_indices, words.offsets)
    next_starts = np.append(words.starts[1:], len(words.data))[removed_indices]
    text_ends = bounds[1:].repeat(np.diff(removed_offsets))
    starts = words.starts[removed_indices]
    ends = np.minimum(next_starts, text_ends)
    data = words.data[~_build_coverage_mask(len(words.data), starts, ends)]
    texts = to_binary_array(
        data, bounds - lengths_to_offsets(ends - starts)[removed_offsets]
    ).view(pa.string())
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": texts.take(pa.array(np.arange(len(texts)), mask=is_null)),
            "n_words": words.counts,
            "n_removed": np.diff(removed_offsets),
        }
    )


def remove_repeats(docs: DataFrame, k: int = 13, hash_bits: int = 64) -> DataFrame:
    """Remove duplicate passages, returning doc_id, text, n_words (before removal) and n_removed.

    A word and its trailing whitespace are removed if the word is in a k-word window that also
    occurs in a document with a lower id. Windows are matched against the original, untruncated
    texts, so the first occurrence is always kept. Repeats within a document, or between rows with
    the same id, are also kept. Null texts remain null, and null and empty texts have zero words.
    Rows with a null id are neither modified nor used as a source. The output has one row per
    input row, so empty input produces empty output.
    """
    spans = find_repeated_spans(docs, k, hash_bits)

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, slices(batches))

    return _with_ranges(
        _with_text_version(docs), spans, ["doc_id", "version"], "left"
    ).mapInArrow(
        remove_partition_spans, "doc_id long, text string, n_words long, n_removed long"
    )
