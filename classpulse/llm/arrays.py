"""Flat NumPy representations of text for vectorised batch processing within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of 64-bit integers into byte strings, dropping high bytes no value uses."""
    width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    return to_binary_array(
        values.view(np.uint8).reshape(-1, 8)[:, :width].flatten(), offsets * width
    )


def unpack_integers(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Unpack the output of `pack_integers` into a flat array, given the value count per row."""
    data, offsets = to_utf8_buffer(packed)
    widths = np.repeat(np.diff(offsets) // np.maximum(counts, 1), counts)
    return (
        _sliding_uint64_view(data)[np.cumsum(widths) - widths] & _LOW_BYTE_MASKS[widths]
    ).view(np.int64)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and their offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in texts])


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about `size` bytes of text, to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            bounds = find_run_offsets(to_utf8_buffer(batch[column])[1][:-1] // size)
            for start, end in zip(bounds, bounds[1:]):
                yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by numeric keys so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = find_run_offsets(*(batch[key].to_numpy() for key in keys))[
            -2
        ]
        if (
            last_group_start
            or pending
            and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. `offsets[i]` indexes text i's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        data, text_offsets = to_utf8_buffer(texts)
        return cls.within(
            data,
            text_offsets,
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
            text_offsets,
        )

    @classmethod
    def within(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        split_offsets: np.ndarray,
    ) -> "Words":
        """Split the runs in `word_mask` at `split_offsets`, which must include `text_offsets`."""
        is_continuation = np.zeros(len(data) + 1, dtype=bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[split_offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def lower(self) -> "Words":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return replace(self, data=self.data | is_upper.view(np.uint8) << 5)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = _sliding_uint64_view(self.data)

        def hash_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            tail_counts = (lengths[long_idx] - 1) >> 3
            word_idx = np.repeat(long_idx, tail_counts)
            chunk_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) << 3
            tail_hashes = hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            )
            hashes[long_idx] += np.diff(
                np.cumsum(tail_hashes)[np.cumsum(tail_counts) - 1], prepend=np.uint64(0)
            )
        return hashes


def compute_window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the `width`-element sliding windows in each segment, and their offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
        rolling_hashes *= HASH_MULTIPLIER
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


class IntegerMap:
    """A vectorised linear-probing hash table with non-negative integer keys and values."""

    def __init__(self, bits: int = 12):
        self.size = 0
        self._bits = bits
        self._slots = np.full((1 << bits, 2), -1, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * HASH_MULTIPLIER) >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slot_idx = self._home(keys)
        slot_keys, values = self._slots.take(slot_idx, axis=0).T
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slot_idx[pending] += 1
            slot_keys, values[pending] = self._slots.take(
                slot_idx[pending], axis=0, mode="wrap"
            ).T
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already present."""
        self.size += len(keys)
        if 5 * self.size > 2 * len(self._slots):
            entries = self._slots[self._slots[:, 0] >= 0]
            keys = np.concatenate([entries[:, 0], keys])
            values = np.concatenate([entries[:, 1], values])
            self._bits = (3 * self.size).bit_length()
            self._slots = np.full((1 << self._bits, 2), -1, np.int64)
        slot_idx = self._home(keys)
        while len(keys):
            is_empty = self._slots[slot_idx, 0] < 0
            self._slots[slot_idx[is_empty], 0] = keys[is_empty]
            inserted = self._slots[slot_idx, 0] == keys
            self._slots[slot_idx[inserted], 1] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slot_idx = (slot_idx[~inserted] + 1) % len(self._slots)
