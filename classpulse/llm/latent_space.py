"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD.

The passage-term matrix is never materialised. Tasks rebuild their rows from the text and multiply
them by a thin matrix, and Spark sums the products (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classpulse.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    slices,
    to_python_strings,
    to_utf8_buffer,
)

# Feature hashing: words map to N_TERMS buckets, and selected terms to at most _MAX_COLUMNS columns.
_TERM_BITS = 20
N_TERMS = 1 << _TERM_BITS
_MAX_COLUMNS = 1 << 15

_OVERSAMPLING = 8
_SUM_BLOCK_SIZE = 8192
SLICE_BYTES = 1 << 19


def sum_partition_arrays(
    df: DataFrame, accumulate, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum fixed-shape arrays, one per partition, filled in place by `accumulate(total, batches)`.

    Partial sums are shuffled and reduced in blocks, so only the total is collected to the driver.
    """
    size = int(np.prod(shape))
    schema = "start long, numbers binary"

    def serialise_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        accumulate(total.reshape(shape), batches)
        for start in range(0, size, _SUM_BLOCK_SIZE):
            if (values := total[start : start + _SUM_BLOCK_SIZE]).any():
                yield serialise_block(start, values)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_buffer())
        for start, values in sums.items():
            yield serialise_block(start, values)

    result = np.zeros(size)
    blocks_df = (
        df.mapInArrow(compute_partial_sums, schema)
        .repartition("start")
        .mapInArrow(merge_partial_sums, schema)
    )
    for start, values in blocks_df.collect():
        result[start : start + _SUM_BLOCK_SIZE] = np.frombuffer(values)
    return result.reshape(shape)


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation.

    Each Chinese or Japanese character is treated as a separate word.
    """
    data, offsets = to_utf8_buffer(
        pa.array(
            [text.lower().encode() for text in to_python_strings(texts)], pa.binary()
        )
    )
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Find the UTF-8 lead bytes of Latin-1 symbols, general and CJK punctuation, kana and ideographs.
    symbol_starts = np.flatnonzero(data == 0xC2)
    wide_char_starts = np.flatnonzero(data - np.uint8(0xE2) < 8)
    punct_starts = wide_char_starts[
        (data[wide_char_starts] <= 0xE3) & (data[wide_char_starts + 1] == 0x80)
    ]
    is_word_byte[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    words = Words.within(
        data,
        offsets,
        is_word_byte,
        np.concatenate([offsets, wide_char_starts, wide_char_starts + 3]),
    )
    return words.hashes(), words.offsets


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i has the columns and values from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of stored entries."""
        lengths = np.diff(self.offsets)
        result = np.zeros((len(lengths), dense.shape[1]), np.float32)
        order = np.argsort(lengths)
        run_offsets = find_run_offsets(lengths[order]).tolist()
        for start, end in zip(run_offsets, run_offsets[1:]):
            entry_offsets = np.arange(lengths[order[start]])
            batch_size = 1024 // max(len(entry_offsets), 1) + 1
            for batch_start in range(start, end, batch_size):
                rows = order[batch_start : min(batch_start + batch_size, end)]
                entry_indices = self.offsets[rows, None] + entry_offsets
                dense_rows = dense.take(self.columns[entry_indices], axis=0)
                result[rows] = np.matmul(
                    self.values[entry_indices][:, None, :], dense_rows
                )[:, 0]
        return result

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose of the matrix."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return SparseRows(
            offsets, offsets_to_segment_ids(self.offsets)[order], self.values[order]
        )


@dataclass(frozen=True)
class Passages:
    """Sliding word windows, each with its source text index, global word offset and term counts."""

    texts: np.ndarray
    starts: np.ndarray
    counts: SparseRows

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, width: int, stride: int
    ) -> "Passages":
        """Build windows covering every word, shifting each text's last one back to full width."""
        lengths = np.diff(offsets)
        max_starts = np.maximum(lengths - width, 0)
        windows_per_text = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(windows_per_text))
        relative_starts = np.minimum(
            concat_ranges(np.zeros_like(windows_per_text), windows_per_text) * stride,
            max_starts[text_indices],
        )
        starts = offsets[text_indices] + relative_starts

        terms = np.full(len(hashes) + width, N_TERMS, np.int32)
        terms[: len(hashes)] = hashes >> np.uint64(64 - _TERM_BITS)
        windows = np.lib.stride_tricks.sliding_window_view(terms, width)[starts]
        short_rows = np.flatnonzero(lengths[text_indices] < width)
        windows[short_rows] = np.where(
            np.arange(width) < lengths[text_indices[short_rows], None],
            windows[short_rows],
            N_TERMS,
        )
        windows.sort(axis=1)
        is_run_start = np.ones(windows.shape, bool)
        is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        counts = np.diff(run_starts, append=windows.size).astype(np.float32)
        term_counts = SparseRows(
            lengths_to_offsets(is_run_start.sum(axis=1)),
            windows.ravel()[run_starts],
            counts,
        )
        return cls(text_indices, starts, term_counts)


def compute_idf(texts_df: DataFrame, width: int) -> np.ndarray:
    """Compute each term's smoothed IDF over the passages of all texts. The padding term gets 0."""

    def accumulate(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in slices(batches, size=SLICE_BYTES):
            passages = Passages.of(*hash_normalised_words(batch["text"]), width, width)
            np.add.at(total, passages.counts.columns, 1.0)
            total[-1] += len(passages.starts)

    total = sum_partition_arrays(texts_df, accumulate, (N_TERMS + 2,))
    return np.append(1 + np.log((1 + total[-1]) / (1 + total[:N_TERMS])), 0).astype(
        np.float32
    )


class TfidfVectoriser:
    """Converts passages to L2-normalised TF-IDF rows, keeping only the given terms' columns.

    Other terms affect a passage's norm, but add nothing to dot products with passages of these terms.
    """

    def __init__(self, idf: np.ndarray, terms: np.ndarray):
        terms = np.setdiff1d(terms, [N_TERMS])
        self._idf = idf
        self.n_columns = min(len(terms), _MAX_COLUMNS)
        self._columns = np.full(N_TERMS + 1, -1, np.int16)
        self._columns[terms] = np.arange(len(terms)) % _MAX_COLUMNS

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word hash."""
        return self._idf[hashes >> np.uint64(64 - _TERM_BITS)]

    def rows(self, passages: Passages) -> SparseRows:
        """Return the passages' TF-IDF rows, using sublinear (logarithmic) term frequency."""
        counts = passages.counts
        values = (1 + np.log(counts.values)) * self._idf.take(counts.columns)
        norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
        columns = self._columns.take(counts.columns)
        selected_indices = np.flatnonzero(columns >= 0)
        offsets = np.searchsorted(selected_indices, counts.offsets)
        return SparseRows(
            offsets,
            columns[selected_indices],
            values[selected_indices] / norms.repeat(np.diff(offsets)),
        )


def fit_latent_basis(
    texts_df: DataFrame,
    queries: SparseRows,
    vectoriser: TfidfVectoriser,
    width: int,
    rank: int,
    passes: int,
) -> np.ndarray:
    """Compute the leading right singular vectors of the corpus passages and queries combined.

    The queries get the same total weight as the corpus, so that the space can distinguish them.
    Each corpus pass is one step of randomly initialised subspace iteration. The vectors are
    recovered from the final product by the Nyström method (Tropp et al., 2017).
    """
    n_queries = len(queries.offsets) - 1
    n_columns = vectoriser.n_columns
    sketch_size = min(rank + _OVERSAMPLING, n_columns)
    rng = np.random.default_rng(0)
    queries_transposed = queries.transposed(n_columns)
    product = queries_transposed.times(
        rng.standard_normal((n_queries, sketch_size), np.float32)
    )
    product = product + 1e-3 * rng.standard_normal(product.shape)
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(product)[0], np.float32)
        product = queries_transposed.times(queries.times(basis)) / n_queries
        product = product + _mean_gram_product(texts_df, vectoriser, basis, width)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False)[0][:, :rank], np.float32
    )


def _mean_gram_product(
    texts_df: DataFrame, vectoriser: TfidfVectoriser, basis: np.ndarray, width: int
) -> np.ndarray:
    """Compute `A.T @ A @ basis / n`, where A is the TF-IDF matrix of all n passages."""

    def accumulate(total: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in slices(batches, size=2 * SLICE_BYTES):
            passages = Passages.of(*hash_normalised_words(batch["text"]), width, width)
            tfidf = vectoriser.rows(passages)
            total[:-1] += tfidf.transposed(len(basis)).times(tfidf.times(basis))
            total[-1] += len(passages.starts)

    total = sum_partition_arrays(texts_df, accumulate, (len(basis) + 1, basis.shape[1]))
    return total[:-1] / np.maximum(total[-1], 1)
