"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer reads characters, and each transition outputs a token count. It is the product of
three small state machines: one matches special tokens, one pre-tokenizes the text into pieces
according to the tokenizer's split pattern, and one tracks BPE merges within a piece.

Merge tracking relies on a property of BPE (Berglund and van der Merwe, 2023): a token sequence is
the canonical encoding of its text if and only if every adjacent pair is canonical. A state is
therefore a set of candidate tokens, each with its previous token and pending token count, as in
the determinisation of weighted automata (Mohri, 1997).

The full transducer is finite but very large, so transitions are compiled lazily on first use.
"""

import numpy as np

from classpulse.llm.arrays import IntegerMap
from classpulse.llm.vocabulary import CONTRACTIONS, LETTER, OTHER, SPACE, Vocabulary

START = 0
END_OF_TEXT = 0x110000

_NO_PIECE = -1

# A candidate token is packed into one integer with bit fields of this width. From least to most
# significant: its vocabulary trie node, the previous token, and the count of tokens not yet emitted.
_FIELD_BITS = 22
_MASK = _NO_TOKEN = (1 << _FIELD_BITS) - 1
_PENDING_SHIFT = 2 * _FIELD_BITS
_NEW_PIECE = (_NO_TOKEN << _FIELD_BITS,)

# State tuple: the matched special token prefix, the current piece's character kind, buffered
# characters that need lookahead to be assigned to a piece, and the candidate tokens.
_INITIAL_STATE = ("", _NO_PIECE, "", _NEW_PIECE)


class _MergeTracker:
    """Tracks BPE merges within a piece, one byte at a time."""

    def __init__(self, vocabulary: Vocabulary):
        rules = vocabulary.merges.tolist()
        self._rank = {
            left << _FIELD_BITS | right: rank
            for rank, (left, right, _) in enumerate(rules)
        }
        self._made = {
            token: (-1, token, token) for token in vocabulary.byte_ids.tolist()
        }
        for rank, (left, right, token) in enumerate(rules):
            if token in self._made or left not in self._made or right not in self._made:
                raise ValueError(
                    "Every token must be made by one merge, after both its parts."
                )
            if not self._stay_apart(left, right, rank):
                raise ValueError("Every token must be the encoding of its own bytes.")
            self._made[token] = (rank, left, right)
        self._child: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token in self._made:
            node = 0
            for byte in vocabulary.spellings[token]:
                node = self._child.setdefault(node << 8 | byte, len(self._child) + 1)
            self._token_at[node] = token
        self._inner = {key >> 8 for key in self._child}

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with rank below `rank_limit` crosses the token boundary.

        Undoes each token's merges in reverse rank order, checking every pair at the boundary.
        """
        while self._rank.get(left << _FIELD_BITS | right, rank_limit) >= rank_limit:
            left_rank, _, inner_left = self._made[left]
            right_rank, inner_right, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def step(
        self, candidates: tuple[int, ...], byte: int
    ) -> tuple[tuple[int, ...], int]:
        """Consume a byte and return the next candidates and the emitted count common to all of them."""
        next_candidates = []
        for candidate in candidates:
            node = self._child.get((candidate & _MASK) << 8 | byte)
            if node in self._inner:
                next_candidates.append(candidate & ~_MASK | node)
            if node in self._token_at:
                prev_token = candidate >> _FIELD_BITS & _MASK
                token = self._token_at[node]
                if prev_token == _NO_TOKEN or self._stay_apart(
                    prev_token, token, _MASK
                ):
                    completed = (
                        (candidate >> _PENDING_SHIFT) + 1
                    ) << _PENDING_SHIFT | token << _FIELD_BITS
        next_candidates.append(completed)
        emitted = min(next_candidates) >> _PENDING_SHIFT
        if emitted:
            next_candidates = [
                candidate - (emitted << _PENDING_SHIFT) for candidate in next_candidates
            ]
        return tuple(next_candidates), emitted


class _TransitionCompiler:
    """Computes the next state and emitted token count for a state and input symbol."""

    def __init__(self, vocabulary: Vocabulary, char_kinds: np.ndarray):
        self._merges = _MergeTracker(vocabulary)
        self._kinds = char_kinds.tobytes()
        self._specials = set(vocabulary.specials)
        if any(
            token != other and token in other
            for token in self._specials
            for other in self._specials
        ):
            raise ValueError("No special token may be part of another.")
        self._special_starts = {
            text[: n + 1] for text in self._specials for n in range(len(text))
        }

    def transition(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        special_prefix, self._piece, self._held, self._under_way = state
        self._emitted = 0
        if symbol == END_OF_TEXT:
            for character in special_prefix:
                self._split(character)
            return _INITIAL_STATE, self._finish()
        special_prefix += chr(symbol)
        while special_prefix and special_prefix not in self._special_starts:
            self._split(special_prefix[0])
            special_prefix = special_prefix[1:]
        if special_prefix in self._specials:
            return _INITIAL_STATE, self._finish() + 1
        return (special_prefix, self._piece, self._held, self._under_way), self._emitted

    def _split(self, character: str) -> None:
        kind = self._kinds[ord(character)]
        if self._held and self._joins_held(character, kind):
            return
        if kind != self._piece:
            self._close()
        if kind == SPACE or character == "'" and self._piece == _NO_PIECE:
            self._held = character
        else:
            self._extend(character, kind)

    def _joins_held(self, character: str, kind: int) -> bool:
        """Resolve the buffered apostrophe or whitespace. Return True if `character` was consumed."""
        buffered, self._held = self._held, ""
        if buffered + character in CONTRACTIONS:
            self._extend(buffered + character, OTHER)
            self._close()
        elif buffered == "'" and any(suffix[1] == character for suffix in CONTRACTIONS):
            self._held = buffered + character
        elif buffered[0] == "'":
            self._release(buffered)
            return False
        elif kind == SPACE:
            self._extend(buffered, SPACE)
            self._held = character
        else:
            # Split off the last whitespace character before a word; a plain space prefixes the word.
            self._close()
            self._extend(buffered, kind if buffered == " " else SPACE)
            return False
        return True

    def _release(self, buffered: str) -> None:
        self._extend(buffered[0], OTHER if buffered[0] == "'" else SPACE)
        if buffered[1:]:
            self._close()
            self._extend(buffered[1:], LETTER)

    def _extend(self, characters: str, kind: int) -> None:
        self._piece = kind
        for byte in characters.encode():
            self._under_way, emitted = self._merges.step(self._under_way, byte)
            self._emitted += emitted

    def _close(self) -> None:
        self._emitted += self._under_way[-1] >> _PENDING_SHIFT
        self._piece, self._under_way = _NO_PIECE, _NEW_PIECE

    def _finish(self) -> int:
        if self._held:
            self._release(self._held)
        self._close()
        return self._emitted


class CountingTransducer:
    """A lazily compiled transition table. Input symbols are code points and END_OF_TEXT."""

    def __init__(self, vocabulary: Vocabulary, char_kinds: np.ndarray):
        self._compiler = _TransitionCompiler(vocabulary, char_kinds)
        self.forget()

    def forget(self) -> None:
        """Clear cached transitions to free memory. Invalidates all state ids except START."""
        self.states = [_INITIAL_STATE]
        self._numbers = {_INITIAL_STATE: START}
        self._table = IntegerMap()
        self._walked: dict[int, int] = {}

    def _compile(self, key: int) -> int:
        state, emitted = self._compiler.transition(
            self.states[key >> _FIELD_BITS], key & _MASK
        )
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id << _FIELD_BITS | emitted

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _FIELD_BITS | symbols
        transitions = self._table.get(keys)
        missing_indices = np.flatnonzero(transitions < 0)
        if len(missing_indices):
            missing_keys = keys[missing_indices].tolist()
            compiled = {key: self._compile(key) for key in set(missing_keys)}
            self._table.add(np.array(list(compiled)), np.array(list(compiled.values())))
            transitions[missing_indices] = [compiled[key] for key in missing_keys]
        return transitions >> _FIELD_BITS, transitions & _MASK

    def walk(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        """Consume `symbols` starting from `state` and return the final state and total token count."""
        cache, emitted = self._walked, 0
        for symbol in symbols.tolist():
            key = state << _FIELD_BITS | symbol
            if key not in cache:
                cache[key] = self._compile(key)
            state = cache[key] >> _FIELD_BITS
            emitted = emitted + (cache[key] & _MASK)
        return state, emitted
