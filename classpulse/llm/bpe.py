"""Byte-pair encoding (BPE) of text to token ids, and decoding back to text.

Rows are independent, so no shuffle is needed. Each task pre-tokenizes a slice of texts, encodes
each distinct pre-token once with `MergeTrees`, and reassembles the results in text order.
"""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from classpulse.llm.arrays import (
    to_binary_array,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    slices,
    to_python_strings,
    to_utf8_buffer,
)
from classpulse.llm.frames import select_id_and_text
from classpulse.llm.merge_trees import MergeTrees
from classpulse.llm.vocabulary import (
    CONTRACTIONS,
    DIGIT,
    DOTTED_CAPITAL_I,
    SPACE,
    Vocabulary,
    case_pairs,
    character_kinds,
    read_vocabulary,
)


class Codec:
    """Encodes and decodes columns within a task, using a vocabulary and Unicode lookup tables."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        char_classes: np.ndarray,
        case_mapping: tuple[np.ndarray, ...],
    ):
        self._vocabulary = vocabulary
        self._kinds = char_classes
        self._case_pairs = case_mapping
        longest_first = sorted(self._vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._trees = None

    def _prepare(self) -> None:
        """Build the large lookup tables lazily to avoid serialising them with every task."""
        if self._trees is None:
            self._trees = MergeTrees(self._vocabulary)
            self._spellings = pa.array(self._vocabulary.spellings, pa.large_binary())
            self._lower = np.arange(len(self._kinds), dtype=np.uint32)
            self._lower[self._case_pairs[0]] = self._case_pairs[1]

    def _normalised(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self._vocabulary.word_level:
            return to_code_points(segments)
        to_nfc = normalizers.NFC().normalize_str
        nfc_segments = (
            s if unicodedata.is_normalized("NFC", s) else to_nfc(s) for s in segments
        )
        code_points, bounds = to_code_points(
            [
                text.replace(DOTTED_CAPITAL_I, DOTTED_CAPITAL_I.lower())
                for text in nfc_segments
            ]
        )
        return self._lower.take(code_points), bounds

    def _piece_bounds(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return pre-token offsets by applying the tokenizer's split pattern to each segment."""
        char_classes = self._kinds.take(code_points)
        is_boundary = np.zeros(len(code_points) + 3, bool)
        is_boundary[bounds] = True
        split_mask = is_boundary[:-2].copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self._vocabulary.word_level:
            split_mask[:-1] |= char_classes == DIGIT
        else:
            last_spaces = np.flatnonzero(
                (char_classes[:-1] == SPACE)
                & (char_classes[1:] != SPACE)
                & ~is_boundary[1:-3]
            )
            split_mask[last_spaces] = True
            split_mask[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix[1:], 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            split_mask[positions + 1] = False
            split_mask[positions + len(suffix)] = True
        return np.flatnonzero(split_mask)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        self._prepare()
        split_texts = [self._special.split(text) for text in texts]
        code_points, bounds = self._normalised(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        split_offsets = self._piece_bounds(code_points, bounds)
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode() + b" ", np.uint8
        )
        pretokens = to_binary_array(
            data, np.flatnonzero(data >> 6 != 0b10)[split_offsets]
        )
        starts = split_offsets[:-1]
        if self._vocabulary.word_level:
            non_space_mask = self._kinds[code_points[starts]] != SPACE
            pretokens = pretokens.filter(non_space_mask)
            starts = starts[non_space_mask]

        dict_encoded = pretokens.dictionary_encode()
        dict_indices = dict_encoded.indices.to_numpy()
        tokens, offsets = self._trees.encode(*to_utf8_buffer(dict_encoded.dictionary))
        counts = np.diff(offsets)[dict_indices]
        ids = tokens[concat_ranges(offsets[dict_indices], counts)]

        segment_offsets = lengths_to_offsets(counts)[np.searchsorted(starts, bounds)]
        special_offsets = lengths_to_offsets([len(parts) // 2 for parts in split_texts])
        first_segments = special_offsets + np.arange(len(special_offsets))
        special_ids = [
            self._vocabulary.specials[text]
            for parts in split_texts
            for text in parts[1::2]
        ]
        if special_ids:
            ids = np.insert(
                ids, np.delete(segment_offsets, first_segments), special_ids
            )
        return pa.ListArray.from_arrays(
            segment_offsets[first_segments] + special_offsets, ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        self._prepare()
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        separator = pa.scalar(
            b" " if self._vocabulary.word_level else b"", pa.large_binary()
        )
        return pa.array(
            to_python_strings(pc.binary_join(tokens, separator)), pa.string()
        )


def load_codec(tokenizer_path: str) -> Codec:
    """Load a codec from a tokenizer file."""
    return Codec(read_vocabulary(tokenizer_path), character_kinds(), case_pairs())


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids and optionally the round-trip text `decoded`.

    No BOS or EOS token is added, and special token strings map to their ids. Null and empty texts
    produce no ids, and texts are never truncated. Among pairs of equal rank the leftmost merges
    first. Duplicate rows and null ids are preserved. Empty input produces empty output.
    """
    codec = load_codec(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=2 << 20):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": codec.encode(to_python_strings(batch["text"])),
            }
            if with_decoded:
                columns["decoded"] = codec.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of doc_id and token_ids to doc_id and text, keeping special tokens.

    A byte-level tokenizer restores the original text, with U+FFFD for invalid UTF-8. A word-level
    one joins tokens with spaces. Null and unknown ids are skipped; a null list is treated as empty.
    """
    codec = load_codec(tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                doc_ids, token_ids = batch.slice(start, 512).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": codec.decode(token_ids)}
                )

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(decode_partition, "doc_id long, text string")
