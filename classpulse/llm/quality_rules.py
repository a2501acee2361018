"""Quality rules whose limits adapt to each language and source. Built-in functions only.

What is normal differs: German words are long, and a programming forum is full of symbols. So each
signal's limits come from its quartiles within the document's language and source. They are read
from DDSketches (Masson, Rim and Lee, 2019): counts of values in buckets of equal relative width.
Sketches merge by adding counts, those of tasks into a source's, and those into a language's and
the corpus's. So no group meets in one task, and limits don't depend on how rows are partitioned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.llm.frames import WORD_PATTERN, skew_safe_left_join, split_words
from classpulse.session import written

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# The groups whose limits can apply to a document, from the narrowest on.
_SCOPES = {"of_source": ("lang", "source"), "of_language": ("lang",), "of_corpus": ()}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. Its spread counts as `min_spread` where a group is more uniform."""

    part: str
    whole: str
    min_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, can_be_too_low=True),
    "words_without_letters": QualitySignal("n_letterless", "n_words", 0.05),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.12),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.1),
}


def _filter_adjacent_duplicates(ordered: Column, key) -> Column:
    def has_twin(item: Column, i: Column) -> Column:
        before = F.get(ordered, i - 1)
        after = F.get(ordered, i + 1)
        return key(item).eqNullSafe(key(before)) | key(item).eqNullSafe(key(after))

    return F.filter(ordered, has_twin)


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Count the `words` that lie in a three-word window which occurs twice.

    Sorting numbers is far cheaper than sorting text, so windows are first sorted by a hash with
    their position in the low bits, and only those that share a hash are compared as text.
    """
    words, starts = F.col("words"), F.col("starts")

    def window(at: Column) -> list[Column]:
        return [F.get(words, at + shift) for shift in range(3)]

    def hashed(_: Column, at: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(at)), _POSITION_BITS).bitwiseOR(at)

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(F.concat_ws(" ", *window(at)).alias("words"), at.alias("at"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    suspects = _filter_adjacent_duplicates(
        F.col("hashed"), lambda key: F.shiftright(key, _POSITION_BITS)
    )
    repeated = _filter_adjacent_duplicates(F.col("spelled"), lambda item: item["words"])
    newly_covered = F.transform(
        starts, lambda at, i: F.least(at - F.get(starts, i - 1), F.lit(3))
    )
    return (
        rows.withColumn("hashed", F.sort_array(F.transform(first_words, hashed)))
        .withColumn("spelled", F.sort_array(F.transform(suspects, spelled)))
        .withColumn("starts", F.sort_array(repeated["at"]))
        .withColumn(
            "n_repeat_words", F.aggregate(newly_covered, F.lit(0), lambda a, b: a + b)
        )
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, lang, source, and the counts from which the signals are made."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    groups = [F.col(name).cast("string") for name in _SCOPES["of_source"]]
    rows = docs.select(
        "doc_id", *groups, F.coalesce(text.cast("string"), F.lit("")).alias("text")
    )
    rows = rows.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
    }
    return _with_repeat_words(rows).select(
        "doc_id",
        *groups,
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return F.try_divide(signal.part, signal.whole)


def _group_key(scope: str) -> Column:
    """A short key for a row's group, in which null is a language or source like any other."""
    return F.unhex(F.md5(F.to_json(F.struct(F.lit(scope), *_SCOPES[scope]))))


def build_quantile_sketches(counts: DataFrame, error: float) -> DataFrame:
    """Per `group` and `signal`, the number `n` of values within that error of each `value`."""
    growth = (1 + error) / (1 - error)
    buckets = [
        F.struct(
            F.lit(name).alias("signal"),
            F.ceil(F.log(growth, _signal_ratio(signal))).alias("bucket"),
        )
        for name, signal in SIGNALS.items()
    ]
    of_sources = (
        counts.select(*_SCOPES["of_source"], F.inline(F.array(*buckets)))
        .groupBy(*_SCOPES["of_source"], "signal", "bucket")
        .count()
    )
    # Zero has no logarithm, so its bucket is null.
    middle = F.zeroifnull(2 * F.pow(F.lit(growth), "bucket") / (growth + 1))
    return (
        of_sources.withColumn("group", F.explode(F.array(*map(_group_key, _SCOPES))))
        .groupBy("group", "signal", "bucket")
        .agg(F.sum("count").alias("n"))
        .select("group", "signal", middle.alias("value"), "n")
    )


def compute_adaptive_limits(
    sketches: DataFrame, fence: float, min_docs: int
) -> DataFrame:
    """Per `group` of at least `min_docs` rows, the `limits` of every signal.

    A limit lies `fence` spreads beyond its quartile (Tukey's fence). Unlike a fixed percentile,
    that rejects nothing in a group without outliers.
    """
    sketch = Window.partitionBy("group", "signal")
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(sketch.orderBy("value")),
            "total": F.sum("n").over(sketch),
        }
    ).filter(F.col("total") >= min_docs)

    def quantile(name: str, share: float) -> Column:
        reached = (F.col("signal") == name) & (F.col("rank") >= share * F.col("total"))
        return F.min(F.when(reached, F.col("value")))

    def limits(name: str, signal: QualitySignal) -> Column:
        lower = quantile(name, 0.25)
        upper = quantile(name, 0.75)
        reach = fence * F.greatest(upper - lower, F.lit(signal.min_spread))
        low = lower - reach if signal.can_be_too_low else F.lit(0.0)
        return F.struct(low.alias("low"), (upper + reach).alias("high")).alias(name)

    each = [limits(name, signal) for name, signal in SIGNALS.items()]
    return ranked.groupBy("group").agg(F.struct(*each).alias("limits"))


def apply_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fence: float = 3.0,
    min_docs: int = 30,
    error: float = 0.005,
) -> DataFrame:
    """Per row of doc_id, text, lang and source: its counts, base_failed, reasons and kept.

    Too few words or too many repeated ones fail outright. The other documents set the limits, and
    are kept unless a signal lies beyond them; `reasons` names those signals, and a value on a
    limit passes. A source with fewer than `min_docs` of them uses its language's limits, a small
    language those of the corpus, and so small a corpus has none. Quartiles are off by at most
    the share `error` of their value.

    A null text has no words, and texts of any length count whole. Null languages and sources are
    groups of their own. Repeated rows and null ids stay, and count; no rows give no rows.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    counts = written(compute_text_counts(docs).withColumn("base_failed", base_failed))
    sketches = build_quantile_sketches(counts.filter("not base_failed"), error)
    limits = written(compute_adaptive_limits(sketches, fence, min_docs))

    sources = counts.select(*_SCOPES["of_source"]).distinct()
    for scope in _SCOPES:
        keyed = sources.withColumn("group", _group_key(scope))
        sources = skew_safe_left_join(
            keyed, limits.withColumnRenamed("limits", scope), ["group"], "source"
        )
    in_force = written(
        sources.select(
            _group_key("of_source").alias("group"), F.coalesce(*_SCOPES).alias("limits")
        )
    )

    def reason(name: str, signal: QualitySignal) -> Column:
        allowed = F.col("limits")[name]
        return F.when(
            ~_signal_ratio(signal).between(allowed["low"], allowed["high"]), name
        )

    reasons = F.array_compact(
        F.array(*(reason(name, signal) for name, signal in SIGNALS.items()))
    )
    return (
        skew_safe_left_join(
            counts.withColumn("group", _group_key("of_source")),
            in_force,
            ["group"],
            "doc_id",
        )
        .select("doc_id", *BASE_COUNTS, "base_failed", reasons.alias("reasons"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
    )
