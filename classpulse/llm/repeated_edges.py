"""Find repeated edges in a corpus's de Bruijn graph: k-word windows seen in an earlier document.

Each window is shuffled once, as a hash, document id and position. One Spark row per window would
take several times the corpus size, so windows are packed, at about ten bytes each, into one row per
input slice and hash bucket. Each slice is deduplicated before the shuffle, so even a window shared
by a third of all documents is sent to its bucket only once per slice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_integers,
    concat_ranges,
    find_run_offsets,
    slices,
    unpack_integers,
    compute_window_hashes,
)

_REPEAT_COLUMNS = ("doc_id", "position", "source_id", "source_position")
_PACKED_DDL = (
    "bucket int, count long, first_id long, keys binary, id_steps binary, positions binary, "
    "source_positions binary"
)
_SLICE_BYTES = 2 << 20
_BUCKET_TEXT_BYTES = 4 << 20
_MAX_BUFFERED_WINDOWS = 1 << 19


def _split_sources_and_repeats(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[list, list]:
    """Split windows into sources (lowest document id per key) and repeats in later documents."""
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    sizes = np.diff(run_offsets)
    shared_indices = order[
        concat_ranges(run_offsets[:-1][sizes > 1], sizes := sizes[sizes > 1])
    ]
    group_starts = lengths_to_offsets(sizes)[:-1]
    source_ids = np.repeat(
        np.minimum.reduceat(ids[shared_indices], group_starts), sizes
    )
    is_repeat = ids[shared_indices] > source_ids
    masked_positions = np.where(
        is_repeat, np.iinfo(np.int64).max, positions[shared_indices]
    )
    source_positions = np.repeat(
        np.minimum.reduceat(masked_positions, group_starts), sizes
    )
    repeat_indices = shared_indices[is_repeat]
    is_source = np.ones(len(keys), bool)
    is_source[repeat_indices] = False
    return (
        [keys[is_source], ids[is_source], positions[is_source]],
        [
            ids[repeat_indices],
            positions[repeat_indices],
            source_ids[is_repeat],
            source_positions[is_repeat],
        ],
    )


def _pack_buckets(
    buckets, keys, ids, positions, source_positions=None
) -> pa.RecordBatch:
    """Pack windows into one row per bucket. Ids are sorted within a bucket, so their deltas are small."""
    offsets = find_run_offsets(buckets)
    id_deltas = np.diff(ids, prepend=0)
    id_deltas[offsets[:-1]] = 0
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "count": np.diff(offsets),
            "first_id": ids[offsets[:-1]],
            "keys": pack_integers(keys, offsets),
            "id_steps": pack_integers(id_deltas, offsets),
            "positions": pack_integers(positions, offsets),
            "source_positions": (
                pa.nulls(len(offsets) - 1, pa.binary())
                if source_positions is None
                else pack_integers(source_positions, offsets)
            ),
        }
    )


def _unpack_buckets(batch: pa.RecordBatch) -> list[np.ndarray]:
    counts = batch["count"].to_numpy()
    cumulative_deltas = np.cumsum(unpack_integers(batch["id_steps"], counts))
    base_ids = (
        batch["first_id"].to_numpy()
        - cumulative_deltas[lengths_to_offsets(counts)[:-1]]
    )
    ids = cumulative_deltas + np.repeat(base_ids, counts)
    return [
        unpack_integers(batch["keys"], counts),
        ids,
        unpack_integers(batch["positions"], counts),
    ]


def _bucket_windows(batch: pa.RecordBatch, k: int, bucket_bits: int, hash_bits: int):
    """Pack a slice's windows by hash bucket. Repeats found within the slice use negative bucket ids."""
    words = Words.of(batch["text"])
    hashes, offsets = compute_window_hashes(words.hashes(), words.offsets, k)
    row_indices = offsets_to_segment_ids(offsets)
    ids = batch["doc_id"].to_numpy()[row_indices]
    positions = np.arange(len(row_indices)) - offsets[row_indices]
    (hashes, ids, positions), repeats = _split_sources_and_repeats(
        hashes >> 64 - hash_bits, ids, positions
    )

    bucket_mask = (1 << bucket_bits) - 1
    buckets = (hashes & bucket_mask).astype(np.min_scalar_type(bucket_mask))
    order = np.argsort(buckets, kind="stable")
    yield _pack_buckets(
        buckets[order], hashes[order] >> bucket_bits, ids[order], positions[order]
    )

    order = np.lexsort(repeats[1::-1])
    ids, positions, source_ids, source_positions = (column[order] for column in repeats)
    yield _pack_buckets(
        -1 - (ids & bucket_mask), source_ids, ids, positions, source_positions
    )


def _find_bucket_repeats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield each bucket's repeats, deduplicating incrementally so hot keys don't accumulate in memory."""
    bucket, buffer, n_new = -1, [], 0
    for batch in slices(batches, "keys", _SLICE_BYTES):
        bounds = find_run_offsets(batch["bucket"].to_numpy())
        for start, end in zip(bounds, bounds[1:]):
            rows = batch.slice(start, end - start)
            prev_bucket = bucket
            bucket = rows["bucket"][0].as_py()
            if buffer and (bucket != prev_bucket or n_new > _MAX_BUFFERED_WINDOWS):
                sources, repeats = _split_sources_and_repeats(
                    *map(np.concatenate, zip(*buffer))
                )
                buffer = [sources] if bucket == prev_bucket else []
                n_new = 0
                yield repeats
            keys, ids, positions = _unpack_buckets(rows)
            if bucket < 0:
                source_positions = unpack_integers(
                    rows["source_positions"], rows["count"].to_numpy()
                )
                yield [ids, positions, keys, source_positions]
            else:
                buffer.append([keys, ids, positions])
                n_new += len(keys)
    if buffer:
        yield _split_sources_and_repeats(*map(np.concatenate, zip(*buffer)))[1]


def find_repeated_edges(docs: DataFrame, k: int, hash_bits: int = 64) -> DataFrame:
    """Return windows (doc_id, position) whose hash occurs under a lower id at (source_id, source_position)."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max((n_bytes // _BUCKET_TEXT_BYTES).bit_length(), 8)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE_BYTES):
            yield from _bucket_windows(batch, k, bucket_bits, hash_bits)

    def reduce_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats in _find_bucket_repeats(batches):
            yield pa.record_batch(repeats, names=_REPEAT_COLUMNS)

    # Sort first so that a retried task produces the same slices and the same shuffle output.
    return (
        docs.sortWithinPartitions("doc_id", "text")
        .mapInArrow(map_to_buckets, _PACKED_DDL)
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            reduce_buckets, ", ".join(f"{name} long" for name in _REPEAT_COLUMNS)
        )
    )
