"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Overlapping passages of every document are projected into a latent semantic space and compared
with benchmark passages by cosine similarity. Each candidate is then verified on its surrounding
text, using the longest common subsequence (LCS) with the item and a check for the item's answer.
The corpus is read three times and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import slices
from classpulse.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    skew_safe_left_join,
)
from classpulse.llm.latent_space import (
    SLICE_BYTES,
    Passages,
    TfidfVectoriser,
    compute_idf,
    fit_latent_basis,
    hash_normalised_words,
)
from classpulse.session import written

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_MATCH_DDL = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Candidate retrieval settings and match thresholds.

    Overlap is the IDF-weighted fraction of an item's words in its LCS with the text. A match
    requires `min_overlap`, or `min_overlap_with_answer` plus the answer, or `quote_words`
    consecutive words quoted verbatim. If an item has no answer, its last `closing_words` words are
    used instead. Items shorter than `min_words` can't be matched reliably and are skipped.
    The benchmark is processed in blocks of about `block_bytes`, which every task holds in memory.
    """

    passage_words: int = 32
    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    quote_words: int = 13
    closing_words: int = 3
    min_words: int = 5
    block_bytes: int = 1 << 20


def weighted_lcs(item: np.ndarray, weights: np.ndarray, text: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of `item` and `text`."""
    scores = np.zeros(len(text) + 1)
    for word, weight in zip(item, weights):
        match_scores = (scores[:-1] + weight) * (text == word)
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], match_scores))
    return float(scores[-1])


class _BenchmarkItem:
    """A benchmark item preprocessed for matching against the words around a candidate passage."""

    def __init__(
        self,
        words: np.ndarray,
        answer: np.ndarray,
        weights: np.ndarray,
        config: SearchConfig,
    ):
        self.words, self._rule = words, config
        self._shares = weights / max(weights.sum(dtype=np.float64), 1)
        self._answer = (
            answer if len(answer) else words[-config.closing_words :]
        ).tobytes()

    def _is_quoted(self, is_present: np.ndarray, text_bytes: bytes) -> bool:
        mask_bytes = is_present.tobytes()
        ngram_size = self._rule.quote_words
        start = -1
        while (start := mask_bytes.find(b"\x01" * ngram_size, start + 1)) >= 0:
            if self.words[start : start + ngram_size].tobytes() in text_bytes:
                return True
        return False

    def match(self, text: np.ndarray) -> tuple[float, bool] | None:
        """Return (overlap, has_answer), or None if the text doesn't match this item."""
        config, sorted_words = self._rule, np.sort(text)
        is_present = (
            sorted_words.take(sorted_words.searchsorted(self.words), mode="clip")
            == self.words
        )
        has_answer = self._answer in (text_bytes := text.tobytes())
        threshold = config.min_overlap_with_answer if has_answer else config.min_overlap
        if self._is_quoted(is_present, text_bytes):
            threshold = 0.0
        if self._shares @ is_present < threshold or is_present.sum() < config.min_words:
            return None
        overlap = weighted_lcs(self.words[is_present], self._shares[is_present], text)
        return (round(overlap, 6), has_answer) if overlap >= threshold else None


class _BenchmarkIndex:
    """A search index over one benchmark block, in a latent space shared with the corpus."""

    def __init__(
        self,
        items: pa.RecordBatch,
        texts: DataFrame,
        idf: np.ndarray,
        config: SearchConfig,
    ):
        words, offsets = hash_normalised_words(items["text"])
        answers, answer_offsets = hash_normalised_words(items["answer"])
        width = config.passage_words
        passages = Passages.of(words, offsets, width, width // 2)
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._item_of = passages.texts
        self._weights = TfidfVectoriser(idf, passages.counts.columns)
        self._items = [
            _BenchmarkItem(
                item_words, answer, self._weights.of_words(item_words), config
            )
            for item_words, answer in zip(
                np.split(words, offsets[1:-1]), np.split(answers, answer_offsets[1:-1])
            )
        ]
        tfidf = self._weights.rows(passages)
        self._basis = fit_latent_basis(
            texts, tfidf, self._weights, width, config.rank, config.svd_passes
        )
        # Projection shrinks a vector's norm. Compensating on the benchmark side gives an exact
        # copy a cosine of 1, without inflating scores for texts nearly orthogonal to the space.
        embeddings = tfidf.times(self._basis)
        self._queries = embeddings / np.maximum(
            (embeddings * embeddings).sum(axis=1, keepdims=True), 1e-9
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        embeddings = self._weights.rows(passages).times(self._basis)
        chunk_size = (1 << 18) // len(self._queries) + 1
        for start in range(0, len(embeddings), chunk_size):
            cosines = (embeddings[start : start + chunk_size] @ self._queries.T).ravel()
            candidate_idx = np.flatnonzero(cosines >= self._rule.min_cosine)
            passage_idx, query_idx = np.divmod(candidate_idx, len(self._queries))
            item_idx = self._item_of[query_idx]
            yield from zip(
                (passage_idx + start).tolist(),
                item_idx.tolist(),
                cosines[candidate_idx].tolist(),
            )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match between each document and each benchmark item it contains."""
        words, offsets = hash_normalised_words(batch["text"])
        width = self._rule.passage_words
        passages = Passages.of(words, offsets, width, width // 2)
        rows = passages.texts.tolist()
        starts = passages.starts.tolist()
        bounds = offsets.tolist()
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for passage_idx, item_idx, cosine in self._candidates(passages):
            row, start, item = (
                rows[passage_idx],
                starts[passage_idx],
                self._items[item_idx],
            )
            current_best = best_matches.get((row, item_idx), (0.0,))
            if current_best[0] < 1:
                window_start = max(start - len(item.words), bounds[row])
                window_end = min(start + width + len(item.words), bounds[row + 1])
                if result := item.match(words[window_start:window_end]):
                    best_matches[row, item_idx] = max(
                        current_best, (*result, min(cosine, 1.0))
                    )
        matches = [
            (
                batch["doc_id"][row].as_py(),
                self._ids[item_idx],
                cosine,
                overlap,
                has_answer,
            )
            for (row, item_idx), (overlap, has_answer, cosine) in best_matches.items()
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCH_SCHEMA))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    n_blocks = -(-n_bytes // config.block_bytes)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_idx
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in items.columns])
        _, offsets = hash_normalised_words(block["text"].combine_chunks())
        if (has_min_words := np.diff(offsets) >= config.min_words).any():
            yield pa.concat_batches(block.filter(has_min_words).to_batches())


def _search_index(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(index.search, slices(batches, size=SLICE_BYTES))

    return written(docs.mapInArrow(search_partition, _MATCH_DDL))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return doc_id, item_id, cosine, overlap and has_answer for each matching row and item.

    The benchmark has item_id, text and optionally answer. Matching ignores case and punctuation,
    and texts are never truncated. Null and empty texts on either side never match, benchmark items
    are deduplicated, and rows with a null doc_id are skipped.
    """
    docs = select_id_and_text(docs).dropna()
    texts = docs.select("text")
    all_texts = texts.union(benchmark.select(F.col("text").cast("string")))
    idf = compute_idf(all_texts, config.passage_words)
    matches = docs.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    for items in _iter_benchmark_blocks(benchmark, config):
        matches = matches.union(
            _search_index(docs, _BenchmarkIndex(items, texts, idf, config))
        )
    return matches


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, and the best match's overlap and item_id for each row.

    Ties go to the smallest item_id. Clean documents have overlap 0 and a null item_id. Rows with
    the same doc_id get the same result, and rows with a null doc_id are treated as clean. An empty
    benchmark flags nothing, and empty input produces empty output.
    """
    best_match = F.min(F.struct((-F.col("overlap")).alias("shortfall"), "item_id"))
    best_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(F.max("overlap").alias("overlap"), best_match["item_id"].alias("item_id"))
    )
    return skew_safe_left_join(
        docs.select("doc_id"), written(best_matches), ["doc_id"], "doc_id"
    ).select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    matched_ids = find_benchmark_matches(docs, benchmark, config).select("doc_id")
    return docs.join(
        broadcast_if_small(matched_ids),
        docs["doc_id"] == matched_ids["doc_id"],
        "left_anti",
    )
