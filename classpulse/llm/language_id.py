"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lower-cased words
padded with a space on each side. A text is assigned the language whose profile has the smallest
out-of-place distance to the text's most frequent n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    IntegerMap,
    find_run_offsets,
    slices,
    to_python_strings,
)
from classpulse.llm.frames import select_id_and_text
from classpulse.llm.vocabulary import LETTER, character_kinds

# Each n-gram packs into one integer (three left-aligned 21-bit code points), preserving sort order.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE_CODE_POINT = ord(" ")

_MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    size: int
    grams: dict[str, np.ndarray]


def _added_up(ngrams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = ngrams.argsort()
    ngrams = ngrams[order]
    run_starts = find_run_offsets(ngrams)[:-1]
    return ngrams[run_starts], np.add.reduceat(counts[order], run_starts)


def count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in lexicographic order, and their counts.

    Only the trigram centred on each letter is counted; shorter n-grams are derived from those.
    """
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    letter_mask = is_letter[code_points]
    code_points = (code_points - _SPACE_CODE_POINT) * letter_mask + _SPACE_CODE_POINT
    all_trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )[letter_mask[1:-1]]
    all_trigrams.sort()
    run_offsets = find_run_offsets(all_trigrams)
    trigrams = all_trigrams[run_offsets[:-1]]
    counts = run_offsets[1:] - run_offsets[:-1]
    bigrams = (trigrams & (1 << 2 * _CODE_POINT_BITS) - 1) << _CODE_POINT_BITS
    is_word_start = trigrams >> 2 * _CODE_POINT_BITS == _SPACE_CODE_POINT
    return _added_up(
        np.concatenate(
            [
                trigrams,
                bigrams,
                bigrams & _CODE_POINT_MASK << 2 * _CODE_POINT_BITS,
                trigrams[is_word_start] & ~_CODE_POINT_MASK,
            ]
        ),
        np.concatenate([counts, counts, counts, counts[is_word_start]]),
    )


def fit_language_profiles(
    docs_df: DataFrame, size: int = 1000, max_languages: int = 250
) -> LanguageProfiles:
    """Fit a profile for each `lang` from all its texts, breaking frequency ties lexicographically.

    Rows without a language or without letters are ignored, and duplicate rows are counted each
    time. Raises ValueError above `max_languages` languages, as every task holds all profiles.
    """
    is_letter = character_kinds() == LETTER

    def to_record_batches(counts_by_lang: dict) -> Iterator[pa.RecordBatch]:
        for lang, (ngrams, counts) in counts_by_lang.items():
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches):
            texts_by_lang: dict[str, list[str]] = {}
            for lang, text in zip(
                batch["lang"].to_pylist(), to_python_strings(batch["text"])
            ):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                ngram_counts = count_ngrams(" ".join(texts), is_letter)
                if lang in counts_by_lang:
                    ngram_counts = _added_up(
                        *map(np.concatenate, zip(ngram_counts, counts_by_lang[lang]))
                    )
                counts_by_lang[lang] = ngram_counts
            if (
                sum(len(ngrams) for ngrams, _ in counts_by_lang.values())
                > _MAX_BUFFERED_NGRAMS
            ):
                yield from to_record_batches(counts_by_lang)
                counts_by_lang = {}
        yield from to_record_batches(counts_by_lang)

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profile_rows = (
        docs_df.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias(
                "grams"
            )
        )
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    return LanguageProfiles(
        size, {lang: np.array(ngrams) for lang, ngrams in profile_rows}
    )


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, top_k: int = 300
) -> DataFrame:
    """Return doc_id, lang_pred and a score from 0 (no known n-grams) to 1 (ranks match) per row.

    The `top_k` most frequent n-grams of the whole text are compared; an n-gram missing from a
    profile is penalised by the profile size. Ties are broken by language name. Null text, text
    without letters, or an empty set of profiles yields `und` with score 0. Duplicate rows and
    null ids are preserved, and empty input produces empty output.
    """
    is_letter = character_kinds() == LETTER
    languages = sorted(profiles.grams)
    text_ranks = np.arange(min(top_k, profiles.size), dtype=np.int32)[:, None]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_ngrams = np.unique(
            np.concatenate([np.empty(0, np.int64), *profiles.grams.values()])
        )
        ngram_to_row = IntegerMap(16)
        ngram_to_row.add(known_ngrams, np.arange(len(known_ngrams)))
        profile_ranks = np.full(
            (len(known_ngrams) + 1, len(languages)), 2 * profiles.size, np.int32
        )
        for column, lang in enumerate(languages):
            profile_ranks[ngram_to_row.get(profiles.grams[lang]), column] = range(
                len(profiles.grams[lang])
            )

        def find_nearest_language(text: str) -> tuple[str, float]:
            ngrams, counts = count_ngrams(text, is_letter)
            if not len(ngrams) or not languages:
                return "und", 0.0
            top_indices = (
                np.sort(-counts << 32 | np.arange(len(ngrams)))[: len(text_ranks)]
                & 0xFFFFFFFF
            )
            rank_diffs = np.abs(
                profile_ranks[ngram_to_row.get(ngrams[top_indices])]
                - text_ranks[: len(top_indices)]
            )
            distances = np.minimum(rank_diffs, profiles.size).sum(axis=0)
            best_index = distances.argmin()
            return languages[best_index], 1 - distances[best_index] / (
                len(top_indices) * profiles.size
            )

        for batch in slices(batches):
            langs, scores = zip(
                *map(find_nearest_language, to_python_strings(batch["text"]))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": langs, "score": scores}
            )

    return select_id_and_text(docs_df).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
