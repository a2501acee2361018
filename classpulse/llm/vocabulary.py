"""Load byte-pair encoding (BPE) vocabularies from `tokenizers` JSON files.

Two configurations are supported: byte-level, which keeps spaces in the tokens, and word-level,
which lowercases, strips whitespace and adds an end-of-word suffix. The `tokenizers` library is
used only for its Unicode tables, so that character classes and lowercasing match its behaviour.
"""

import json
import os
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from classpulse.llm.arrays import to_code_points

OTHER, LETTER, DIGIT, SPACE = range(4)

# English contraction suffixes that both configurations split into separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The only character that lowercases to more than one code point.
DOTTED_CAPITAL_I = "İ"

# Expected normalizer and pre-tokenizer settings for each supported configuration.
_BYTE_LEVEL_OPTIONS = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL_OPTIONS, "use_regex": True},
}
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_OPTIONS, "use_regex": False},
        ],
    },
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merge rules.

    `spellings` maps token ids to decoded bytes. `merges` has a (left, right, merged) row per rank.
    Before merging, a pre-token is encoded with `byte_ids`, and its final byte with `last_byte_ids`.
    """

    word_level: bool
    spellings: list[bytes]
    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    specials: dict[str, int]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a placeholder from U+0100 up."""
    placeholders = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(placeholders)) for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    preprocessing = {name: config.get(name) for name in _BYTE_LEVEL_CONFIG}
    decoder = (config.get("decoder") or {}).get("type")
    return (
        model.get("type") == "BPE"
        and (preprocessing, decoder)
        in ((_BYTE_LEVEL_CONFIG, "ByteLevel"), (_WORD_LEVEL_CONFIG, None))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file, raising ValueError for unsupported configurations."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_supported(config):
        raise ValueError(
            f"{path} is neither a byte-level nor a word-level BPE tokenizer."
        )
    model = config["model"]
    token_ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    word_level = config["normalizer"] is not None
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    symbols = _byte_symbols()
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}

    token_bytes = [b""] * (max([*token_ids.values(), *special_tokens.values()]) + 1)
    for token, token_id in (token_ids | special_tokens).items():
        is_literal = word_level or token in special_tokens
        token_bytes[token_id] = (
            token.encode()
            if is_literal
            else token.translate(symbol_to_byte).encode("latin")
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    return Vocabulary(
        word_level,
        token_bytes,
        np.array(merges, np.int64).reshape(-1, 3),
        np.array([token_ids[symbol] for symbol in symbols], np.int32),
        np.array([token_ids[symbol + suffix] for symbol in symbols], np.int32),
        special_tokens,
    )


def _all_characters() -> str:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    return code_points.tobytes().decode("utf-32-le")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to LETTER, DIGIT, SPACE or OTHER."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (DIGIT, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        characters = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            _all_characters()
        )
        kinds[to_code_points([characters])[0]] = kind
    return kinds


@cache
def case_pairs() -> tuple[np.ndarray, np.ndarray]:
    """Return the code points that lowercase to a single different one, and their lowercase forms."""
    characters = _all_characters().replace(DOTTED_CAPITAL_I, "")
    original, _ = to_code_points([characters])
    lowercased, _ = to_code_points([normalizers.Lowercase().normalize_str(characters)])
    return original[original != lowercased], lowercased[original != lowercased]
