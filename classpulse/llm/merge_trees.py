"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf i holds the rank of the pair that starts at symbol i, with i in the low bits. Each internal
node holds the minimum of its children, so the root is the leftmost pair of the lowest rank. A merge
changes three leaves, each updated in logarithmic time, so n symbols take O(n log n).
"""

import numpy as np

from classpulse.llm.arrays import IntegerMap, lengths_to_offsets, concat_ranges
from classpulse.llm.vocabulary import Vocabulary

_REMOVED_TOKEN = (1 << 24) - 1
_NO_MERGE = (1 << 24) - 1

# Pieces that fit one of these tree widths are merged in batches; rare longer ones individually.
_WIDTHS = (4, 8, 16, 32, 128)


class MergeTrees:
    """Encodes pieces of text with a vocabulary's BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged = vocabulary.merges.T.copy()
        pair_keys = left << 24 | right
        self._rank = dict(zip(pair_keys.tolist(), range(len(pair_keys))))
        self._rank_table = IntegerMap()
        self._rank_table.add(
            *np.array([list(self._rank), list(self._rank.values())], np.int64)
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets for the non-empty pieces delimited by `offsets`."""
        symbols = self._vocabulary.byte_ids[data]
        symbols[offsets[1:] - 1] = self._vocabulary.last_byte_ids[data[offsets[1:] - 1]]
        lengths = np.diff(offsets)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            pieces = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(pieces), 65536 // width):
                batch = pieces[batch_start : batch_start + 65536 // width]
                positions = concat_ranges(offsets[batch], lengths[batch])
                symbols[positions] = self._merge_side_by_side(
                    symbols[positions], lengths[batch], width
                )
        for piece in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(offsets[piece], offsets[piece + 1])
            symbols[span] = self._merge_one(symbols[span].tolist())
        keep_mask = symbols != _REMOVED_TOKEN
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_side_by_side(
        self, input_symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of pieces whose trees share one array. Each step merges every root pair."""
        tree_offsets = np.arange(len(lengths)) * 2 * width
        input_positions = concat_ranges(tree_offsets, lengths)
        symbols = np.full(2 * width * len(tree_offsets), _REMOVED_TOKEN)
        symbols[input_positions] = input_symbols
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = np.arange(-1, len(symbols) - 1)
        prev_pos[tree_offsets] = tree_offsets

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = (
                self._rank_table.get(symbols[pos] << 24 | symbols[next_pos[pos]])
                & _NO_MERGE
            )
            return ranks * width + (pos & width - 1)

        tree = np.full(len(symbols), _NO_MERGE * width, np.int32)
        tree[input_positions + width] = compute_leaves(input_positions)
        tree_rows = tree.reshape(len(tree_offsets), -1)
        level_size = width
        while level_size := level_size // 2:
            children = tree_rows[:, 2 * level_size : 4 * level_size]
            tree_rows[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(
            tree_offsets := tree_offsets[tree[tree_offsets + 1] < _NO_MERGE * width]
        ):
            rank, relative_pos = np.divmod(tree[tree_offsets + 1], width)
            pos = tree_offsets + relative_pos
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self._merged[rank], _REMOVED_TOKEN
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            tree[removed_pos + width] = _NO_MERGE * width
            changed_pos = np.concatenate([prev_pos[pos], pos])
            tree[changed_pos + width] = compute_leaves(changed_pos)
            nodes = (
                np.concatenate([changed_pos, removed_pos]).reshape(3, -1)
                - tree_offsets
                + width
            )
            for _ in range(width.bit_length() - 1):
                left_children = tree_offsets + (nodes & ~1)
                nodes >>= 1
                tree[tree_offsets + nodes] = np.minimum(
                    tree[left_children], tree[1:][left_children]
                )
        return symbols[input_positions]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        n_symbols = len(symbols)
        width = 1 << n_symbols.bit_length()
        symbols.append(_REMOVED_TOKEN)
        next_pos = list(range(1, n_symbols + 2))
        prev_pos = [0, *range(n_symbols)]

        def compute_leaf(pos: int) -> int:
            return (
                self._rank.get(symbols[pos] << 24 | symbols[next_pos[pos]], _NO_MERGE)
                * width
                + pos
            )

        tree = [_NO_MERGE * width] * (2 * width)
        tree[width : width + n_symbols] = map(compute_leaf, range(n_symbols))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_MERGE * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), _REMOVED_TOKEN
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (removed_pos, prev_pos[pos], pos):
                node = changed_pos + width
                min_value = compute_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = (
                        min_value if min_value < tree[node ^ 1] else tree[node ^ 1]
                    )
                    node >>= 1
        return symbols[:n_symbols]
