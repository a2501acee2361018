"""Pseudonymise PII with format-preserving surrogates, using only built-in Spark functions.

A surrogate preserves the type and format of the original: a card number passes the Luhn check, a
phone number keeps its country code and grouping, an address its street type, and a name its script
and gender. Surrogates derive from a keyed hash, so without the key they reveal only that structure.

Each entity maps to one surrogate across the corpus regardless of formatting, which preserves
referential integrity. Candidates that collide with each other or with a real entity are
regenerated, so distinct entities remain distinct.
"""

import hmac
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm import pii_patterns as patterns
from classpulse.llm.frames import skew_safe_left_join
from classpulse.llm.pii_patterns import ALPHABETS, GIVEN_NAMES, PII_KINDS
from classpulse.session import Workspace, written

# After this many collisions, treat the format as exhausted and add one character per retry.
_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_ATTEMPTS = 64

_ANY_PII_PATTERN = "|".join(
    f"(?:{kind.lead})(?:{kind.value})" for kind in PII_KINDS.values()
)
_FORMATTED_KINDS = [name for name, kind in PII_KINDS.items() if kind.formatted]
_ENTITY_KEYS = ["kind", "entity"]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _interleave(first: Column, second: Column) -> Column:
    return F.array_join(
        F.zip_with(first, second, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _select_by_kind(exprs_by_kind: dict[str, Column], default: Column) -> Column:
    cases = [
        F.when(F.col("kind") == kind, expr) for kind, expr in exprs_by_kind.items()
    ]
    return F.coalesce(*cases, default)


def _has_mention(text: Column) -> Column:
    prefilters = [
        text.rlike(patterns.CUE_CHARACTERS),
        *map(text.contains, patterns.CUE_WORDS),
    ]
    matches_any_kind = text.rlike(
        f"{patterns.STARTS_WORD}(?:{_ANY_PII_PATTERN}){patterns.ENDS_WORD}"
    )
    has_match = reduce(or_, prefilters) & matches_any_kind
    return F.coalesce(has_match | text.rlike(patterns.FULL_NAME_PATTERN), F.lit(False))


def _build_mention_pattern(text: Column) -> Column:
    """Build a per-text regex matching all PII kinds and each word of the text's full names.

    Name words match both as written and in uppercase.
    """
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(patterns.FULL_NAME_PATTERN), 0), " "
    )
    without_titles = F.regexp_replace(
        full_names, patterns.STARTS_WORD + patterns.TITLE_PATTERN, ""
    )
    names = F.array_distinct(
        F.regexp_extract_all(without_titles, F.lit(patterns.NAME_WORD_PATTERN), 0)
    )
    names = F.array_union(names, F.transform(names, lambda name: F.upper(name)))
    alternatives = F.concat_ws(
        "|", F.lit(_ANY_PII_PATTERN), F.sort_array(names, asc=False)
    )
    return F.concat(
        F.lit(f"{patterns.STARTS_WORD}(?:"),
        alternatives,
        F.lit(f"){patterns.ENDS_WORD}"),
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Add each mention's `kind`, `lead` (prefix), `value` and `entity` (normalised value)."""
    mention, value = F.col("mention"), F.col("value")
    given_names = [name for names in GIVEN_NAMES.values() for name in names]
    kind_cases = [
        F.when(mention.rlike(f"^(?:{kind.lead})(?:{kind.value})$"), name)
        for name, kind in PII_KINDS.items()
    ]
    name_kind = F.when(F.initcap(mention).isin(given_names), "given_name").otherwise(
        "surname"
    )
    prefixes = {
        name: F.regexp_extract(mention, f"^({kind.lead})(?:{kind.value})$", 1)
        for name, kind in PII_KINDS.items()
        if kind.lead
    }
    entity = (
        F.when(
            F.col("kind").isin(_FORMATTED_KINDS),
            F.upper(F.regexp_replace(value, r"\P{Alnum}", "")),
        )
        .when(F.col("kind").isin("email", "surname"), F.lower(value))
        .when(F.col("kind") == "given_name", F.initcap(value))
        .otherwise(value)
    )
    return (
        mentions.withColumn("kind", F.coalesce(*kind_cases, name_kind))
        .withColumn("lead", _select_by_kind(prefixes, F.lit("")))
        .withColumn("value", F.substr(mention, F.length("lead") + 1))
        .withColumn("entity", entity)
    )


def _pick_character(alphabet: Column, position: Column) -> Column:
    index = F.pmod(F.xxhash64("seed", position), F.length(alphabet))
    return F.substr(alphabet, index + 1, F.lit(1))


def _scramble_text(text: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Replace each letter and digit with one of the same alphabet and case, keeping punctuation."""
    cased_alphabets = dict.fromkeys(
        [*alphabets, *(alphabet.upper() for alphabet in alphabets)]
    )

    def replace_character(character: Column, position: Column) -> Column:
        matched_alphabet = F.get(
            F.filter(
                F.lit(list(cased_alphabets)), lambda chars: chars.contains(character)
            ),
            0,
        )
        lower_fallback = F.when(character.rlike(r"[\p{Ll}\p{Lo}]"), "aeiou")
        upper_fallback = F.when(character.rlike(r"\p{LC}"), "AEIOU")
        return _pick_character(
            F.coalesce(matched_alphabet, lower_fallback, upper_fallback, character),
            position,
        )

    return F.array_join(F.transform(_split_characters(text), replace_character), "")


def _with_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.reverse(_split_characters(digits)), apply_luhn_weight)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(address: Column, keep_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        width = F.length(original) if keep_widths else F.lit(0)
        min_value = F.lit([0, 1, 10, 100])[width]
        range_size = F.lit([256, 9, 90, 155])[width]
        return (min_value + F.pmod(F.xxhash64("seed", position), range_size)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_street_address(address: Column, scrambled: Column) -> Column:
    street_pattern = F.lit(patterns.STREET_WORD_PATTERN)
    no_leading_zeros = F.regexp_replace(scrambled, r"(?<!\d)0", "1")
    return F.overlay(
        no_leading_zeros,
        F.regexp_substr(address, street_pattern),
        F.regexp_instr(address, street_pattern),
    )


def _generate_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Generate one candidate surrogate per entity for the given attempt."""
    entity = F.col("entity")
    body = F.col("body")
    scrambled = F.col("noise")
    inner_key, outer_key = (
        hmac.digest(key.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    message = F.concat_ws(":", F.lit(inner_key), F.lit(attempt), "kind", entity)
    extra_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    suffix = _select_by_kind(
        {
            "email": F.regexp_extract(entity, r"\.[^.]+$", 0),
            "surname": F.regexp_extract(entity, patterns.GENDERED_SUFFIX_PATTERN, 0),
        },
        F.lit(""),
    )
    stem = F.left(entity, F.length(entity) - F.length("ending"))
    first_char = F.substring(entity, 1, 1)
    scrambled_tail = F.substr(scrambled, F.lit(2))
    first_phone_digit = F.when(first_char == "0", first_char).otherwise(
        _pick_character(F.lit("23456789"), F.lit(-1))
    )
    surrogate = _select_by_kind(
        {
            "card": _with_luhn_digit(
                F.concat(first_char, F.substr(scrambled, F.lit(3)))
            ),
            "iban": _build_iban(
                F.substring(entity, 1, 2), F.substr(scrambled, F.lit(5))
            ),
            "ipv4": _generate_ipv4(entity, keep_widths=not extra_length),
            "phone": F.concat(first_phone_digit, scrambled_tail),
            "street_address": _generate_street_address(entity, scrambled),
        },
        F.concat(scrambled, "ending"),
    )
    is_hex = F.col("kind").isin("hex_address", "secret") & body.rlike(r"^\p{XDigit}+$")
    scramble_expr = (
        F.when(is_hex, _scramble_text(body, (ALPHABETS[0], "abcdef")))
        .when(
            F.col("kind") == "private_key",
            _scramble_text(body, (patterns.BASE64_ALPHABET,)),
        )
        .otherwise(_scramble_text(body))
    )
    return (
        entities.withColumn("ending", suffix)
        .withColumn(
            "seed", F.sha2(F.concat(F.lit(outer_key), F.sha2(message, 256)), 256)
        )
        .withColumn(
            "body", F.concat(stem, F.repeat(F.right(stem, F.lit(1)), extra_length))
        )
        .withColumn("noise", scramble_expr)
        .select(*_ENTITY_KEYS, surrogate.alias("surrogate"))
    )


def _build_given_name_mapping(key: str) -> Column:
    """Map given names by a keyed, collision-free cyclic permutation per script and gender."""
    entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        entries += [f"{old}:{new}" for old, new in zip(cycle, cycle[1:] + cycle[:1])]
    return F.str_to_map(F.lit(",".join(entries)))


def assign_surrogates(entities: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Assign each distinct (kind, entity) pair a surrogate that is unique within its kind.

    No surrogate equals a real entity, except for given names, which are permuted among themselves.
    When candidates collide, the entity that sorts first gets the surrogate and the others retry.
    """
    is_given_name = F.col("kind") == "given_name"
    mapped_name = _build_given_name_mapping(key)[F.col("entity")]
    assigned = entities.filter(is_given_name).withColumn("surrogate", mapped_name)
    pending = entities.filter(~is_given_name)
    for attempt in range(_MAX_ATTEMPTS):
        reserved = assigned.select("kind", "surrogate").union(
            entities.select(*_ENTITY_KEYS)
        )
        candidates = _generate_candidate_surrogates(pending, key, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        candidate_groups = candidates.groupBy("kind", "surrogate").agg(
            F.sort_array(F.collect_list("entity")).alias("rivals"),
            F.every(F.col("entity").isNotNull()).alias("is_free"),
        )
        attempt_results = workspace.write(
            candidate_groups.select(
                "*", F.posexplode("rivals").alias("place", "entity")
            ).select(
                *_ENTITY_KEYS,
                "surrogate",
                (F.col("is_free") & (F.col("place") == 0)).alias("won"),
            )
        )
        assigned = assigned.unionByName(attempt_results.filter("won").drop("won"))
        pending = attempt_results.filter("not won").select(*_ENTITY_KEYS)
        if not pending.count():
            return assigned
    raise ValueError(
        "There are more entities of one kind than there are surrogates for them."
    )


def _match_case(template: Column, text: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(_split_characters(template), _split_characters(text), copy_case), ""
    )


def _format_surrogate() -> Column:
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")
    is_formatted = kind.isin(_FORMATTED_KINDS)
    is_uppercase = kind.isin("email", "given_name", "surname") & (
        value == F.upper(value)
    )
    with_separators = _interleave(
        F.split(value, r"\p{Alnum}", -1), _split_characters(surrogate)
    )
    formatted_value = (
        F.when(is_formatted & value.rlike("[a-z]"), F.lower(with_separators))
        .when(is_formatted, with_separators)
        .when(is_uppercase, F.upper(surrogate))
        .when(kind == "surname", _match_case(value, surrogate))
        .otherwise(surrogate)
    )
    return F.concat("lead", formatted_value)


def replace_personal_data(
    docs: DataFrame, key: str, kinds_column: str = "kinds"
) -> DataFrame:
    """Replace PII in `text` with surrogates and list their kinds, in order, in `kinds_column`.

    An existing `kinds_column` is overwritten, and all other columns pass through. Texts without
    PII, including null and empty ones, are returned unchanged and aren't shuffled. Texts are
    scanned in full regardless of length. Duplicate rows and null ids are preserved, identical
    texts produce identical output, and empty input produces empty output.

    Keep both `key` and the job's query plans secret.
    """
    spark = docs.sparkSession
    text = F.col("text")
    empty_array = F.array().cast("array<string>")
    docs = docs.drop(kinds_column).withColumn("text", text.cast("string"))
    text_key = F.unhex(F.sha2(F.concat_ws(":", F.xxhash64("doc_id"), text), 256))

    with Workspace(spark) as workspace:
        pii_docs = workspace.write(
            docs.filter(_has_mention(text))
            .select(F.struct("*").alias("row"), text, text_key.alias("text_key"))
            .withColumn("pattern", _build_mention_pattern(text))
            .select(
                F.col("row").withField("text", F.lit("")).alias("row"),
                "text_key",
                F.split(text, F.col("pattern"), -1).alias("gaps"),
                F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
            )
        )
        exploded_mentions = pii_docs.select(
            "text_key", F.posexplode("mentions").alias("place", "mention")
        )
        mentions = workspace.write(_parse_mentions(exploded_mentions.distinct()))
        entities = workspace.write(mentions.select(*_ENTITY_KEYS).distinct())
        surrogates = assign_surrogates(entities, key, workspace)
        replacement = F.struct("place", "kind", _format_surrogate().alias("text"))
        replacements = (
            skew_safe_left_join(
                mentions, surrogates, _ENTITY_KEYS, "text_key", may_broadcast=False
            )
            .groupBy("text_key")
            .agg(F.sort_array(F.collect_list(replacement)).alias("new"))
        )
        replacement_texts, kinds = (
            F.coalesce(f"new.{name}", empty_array) for name in ("text", "kind")
        )
        row = F.col("row").withField(
            "text", _interleave(F.col("gaps"), replacement_texts)
        )
        pseudonymised = written(
            pii_docs.join(replacements.hint("merge"), "text_key", "left")
            .select(row.withField(f"`{kinds_column}`", kinds).alias("row"))
            .select("row.*")
        )
    return (
        docs.filter(~_has_mention(text))
        .withColumn(kinds_column, empty_array)
        .union(pseudonymised)
    )
