"""Compute exact token counts without materialising the tokens.

Texts are split into chunks that run through the counting transducer in parallel. Each chunk
produces a state map from each possible entry state to an exit state and an emitted token count.
These maps compose associatively, so a parallel prefix scan gives the cumulative count at every
chunk (Mytkowicz, Musuvathi and Schulte, 2014). One very long text therefore parallelises as well
as many short ones, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classpulse.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slices,
    to_python_strings,
    to_utf8_buffer,
)
from classpulse.llm.frames import select_id_and_text
from classpulse.llm.transducer import END_OF_TEXT, START, CountingTransducer
from classpulse.llm.vocabulary import character_kinds, read_vocabulary

_LOOKBACK = 16
_MAX_STATES = 400_000


def _run_ranges_vectorised(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    entry_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run all symbol ranges in lockstep and return each range's exit state and token count."""
    order = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[order]
    states = entry_states[order]
    emitted = np.zeros(len(order), np.int64)
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    ):
        states[:n_active], n_tokens = transducer.advance(
            states[:n_active], symbols[step:][sorted_starts[:n_active]]
        )
        emitted[:n_active] += n_tokens
    inverse_order = np.argsort(order)
    return states[inverse_order], emitted[inverse_order]


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    bounds: np.ndarray,
    lookback: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk and entry state to the next chunk's entry-state slot and a token count.

    The transducer synchronises quickly, so a short lookback almost always predicts a chunk's entry
    state. Any other exit states of the previous chunk are added until the maps are closed.
    """
    starts = bounds[:-1]
    initial_states = np.full(len(starts), START)
    predicted_states, _ = _run_ranges_vectorised(
        transducer, symbols, starts - lookback, lookback, initial_states
    )
    exit_states, counts = _run_ranges_vectorised(
        transducer, symbols, starts, np.diff(bounds), predicted_states
    )

    slots_by_chunk: dict[int, dict[int, int]] = {}
    transitions, extra_counts = [], []
    for chunk in np.flatnonzero(exit_states[:-1] != predicted_states[1:]).tolist():
        slot, state = 0, int(exit_states[chunk])
        while chunk + 1 < len(starts):
            slot_by_state = slots_by_chunk.setdefault(
                chunk + 1, {int(predicted_states[chunk + 1]): 0}
            )
            is_new = state not in slot_by_state
            transitions.append(
                (chunk, slot, slot_by_state.setdefault(state, len(slot_by_state)))
            )
            if not is_new:
                break
            chunk, slot = chunk + 1, slot_by_state[state]
            state, count = transducer.walk(
                state, symbols[bounds[chunk] : bounds[chunk + 1]]
            )
            extra_counts.append((chunk, slot, count))

    n_slots = max(map(len, slots_by_chunk.values()), default=1)
    next_slots, emitted = np.zeros((2, len(starts), n_slots), np.int64)
    emitted[:, 0] = counts
    for table, cells in ((next_slots, transitions), (emitted, extra_counts)):
        for chunk, slot, value in cells:
            table[chunk, slot] = value
    return next_slots, emitted


def prefix_scan(
    next_slots: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps in O(log n) parallel steps."""
    next_slots = next_slots.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(next_slots):
        intermediate_slots = next_slots[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], intermediate_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], intermediate_slots, axis=1
        )
        stride *= 2
    return next_slots, emitted


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Return the token count of each text. Requires at least one text."""
    code_points, offsets = to_code_points(texts)
    symbols = np.insert(code_points, offsets[1:], END_OF_TEXT)
    offsets = offsets + np.arange(len(offsets))
    n_chunks = -(-np.diff(offsets) // chunk_chars)
    chunk_offsets = lengths_to_offsets(n_chunks)
    relative_starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * chunk_chars
    bounds = np.append(
        offsets[offsets_to_segment_ids(chunk_offsets)] + relative_starts, len(symbols)
    )
    _, emitted = prefix_scan(
        *_build_state_maps(
            transducer, symbols, bounds, np.minimum(relative_starts, _LOOKBACK)
        )
    )
    return np.diff(emitted[chunk_offsets[1:] - 1, 0], prepend=0)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 256
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each row, using a byte-level BPE tokenizer.

    No BOS or EOS token is added, and each special token string counts as one token. Null and empty
    texts have zero bytes and tokens. Texts are never truncated. Rows are processed independently,
    so duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    char_kinds = character_kinds()
    if vocabulary.word_level:
        raise ValueError(
            "Counting needs a byte-level tokenizer; use bpe.encode for this one."
        )
    # Each Python worker reuses its own copy of this cache across tasks to avoid recompiling.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducer = worker_cache.value.pop("machine", None) or CountingTransducer(
            vocabulary, char_kinds
        )
        for batch in slices(batches, size=2 << 20):
            if len(transducer.states) > _MAX_STATES:
                transducer.forget()
            n_bytes = np.diff(to_utf8_buffer(batch["text"])[1])
            n_tokens = count_tokens_per_text(
                transducer, to_python_strings(batch["text"]), chunk_chars
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )
        worker_cache.value["machine"] = transducer

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
