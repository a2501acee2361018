"""Strict validation and lenient type coercion of JSON in a `value` column, entirely in the JVM.

Each message is parsed once into a `members` struct that holds the requested fields as strings.
This is enough in nearly all cases. When the string is ambiguous (2 vs. "2", 1.5 vs. 1.50, null
vs. missing), only that message is reparsed to resolve the field.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING_MAP_TYPE = "'map<string,string>'"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# Spark stops parsing after the first JSON value. To detect trailing content, each message is
# wrapped in an array with this sentinel as the second element. It is random so producers can't forge it.
_SENTINEL = uuid.uuid4().hex

# Token patterns for valid JSON. In the _NEXT_* patterns, group 1 captures the text before the token.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"[\d-][\d.eE+-]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})'
_NEXT_VALUE_PATTERN = rf'\G((?:{_STRING_PATTERN}\s*+:|[^"\d-]++)*+)(?:({_STRING_PATTERN})|({_NUMBER_PATTERN}))'

# The fast path accepts short, compact JSON objects without nesting, escapes or exponents.
_FAST_PATH_MAX_BYTES = 1000
_SIMPLE_VALUE_PATTERN = r'"[^"\\\x00-\x1f]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?|true|false'
_SIMPLE_OBJECT_PATTERN = (
    rf'\A\{{(?:"\w++":(?:{_SIMPLE_VALUE_PATTERN})(?:,(?=")|(?=\}})))*+\}}\z'
)

_NUMERIC_STRING_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_NON_ZERO_INTEGER_PATTERN = r"\A-?[1-9]\d*\z"
_MAYBE_REFORMATTED_PATTERN = r"\A(0|-?\d+\.\d+(E-?\d+)?)\z"


def _parse_json_object(messages: DataFrame, data_type: str) -> DataFrame:
    wrapped = f"""concat('{{"{_SENTINEL}":[', value, ',{{"{_SENTINEL}":0}}]}}')"""
    # Spark continues past some syntax errors and reports them only in the corrupt-record column.
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'corrupt')"
    parsed = f"from_json({wrapped}, '`{_SENTINEL}` array<{data_type}>, corrupt string', {options})"
    items = f"parsed.`{_SENTINEL}`"
    is_valid = f"parsed.corrupt IS NULL AND get({items}, 1)['{_SENTINEL}'] IS NOT NULL"
    # The generator blocks predicate pushdown, which could otherwise make Spark parse a message twice.
    return (
        messages.selectExpr("*", f"explode(array({parsed})) AS parsed")
        .selectExpr("*", f"IF({is_valid}, get({items}, 0), NULL) AS members")
        .drop("parsed")
    )


def parse_json_fields(
    messages: DataFrame, field_names: Iterable[str] = ()
) -> DataFrame:
    """Add a `members` struct of the given fields; null unless `value` is exactly one valid JSON object."""
    fields = ", ".join(f"`{name}`: string" for name in (*field_names, _SENTINEL))
    return _parse_json_object(messages, f"struct<{fields}>")


def parse_all_json_fields(messages: DataFrame) -> DataFrame:
    """Like `parse_json_fields`, but `members` maps every top-level field name to a variant."""
    return _parse_json_object(messages, "map<string,variant>")


def passes_fast_validation(*required_fields: str) -> Column:
    """Cheaply check for a valid object with the required fields. Only false negatives are possible."""
    conditions = [
        f"octet_length(value) < {_FAST_PATH_MAX_BYTES}",
        f"value RLIKE r'{_SIMPLE_OBJECT_PATTERN}'",
    ]
    conditions += [f"""contains(value, '"{name}":')""" for name in required_fields]
    return F.expr(f"({' AND '.join(conditions)}) IS TRUE")


def malformed_reason() -> Column:
    """Return why parsing failed (empty, invalid_json or not_object), or null if it succeeded."""
    parsed = f"""from_json(concat('[', value, ',"{_SENTINEL}"]'), 'array<string>', map({_STRICT_JSON_OPTIONS}))"""
    return F.expr(rf"""CASE WHEN members IS NOT NULL THEN NULL
                  WHEN value IS NULL OR value RLIKE r'\A[ \t\r\n]*+\z' THEN 'empty'
                  WHEN get({parsed}, 1) = '{_SENTINEL}' THEN 'not_object'
                  ELSE 'invalid_json' END""")


def drop_json_fields(*field_names: str) -> Column:
    """Drop the given top-level fields from the object in `value`, preserving number formatting."""
    dropped_keys = ", ".join(f"'{name}'" for name in field_names)
    # Spark returns nested values as JSON text, so temporarily wrap strings and numbers in objects.
    wrapped = f"""regexp_replace(value, r'{_NEXT_VALUE_PATTERN}', '$1{{"{_SENTINEL}$3":[$2]}}')"""
    wrapper_pattern = rf'\{{"{_SENTINEL}([^"]*)":\[({_STRING_PATTERN})?\]\}}'
    retained_entries = f"filter(map_entries(from_json({wrapped}, {_STRING_MAP_TYPE})), m -> m.key NOT IN ({dropped_keys}))"
    entry_json = (
        "concat(btrim(to_json(array(m.key)), '[]'), ':', coalesce(m.value, 'null'))"
    )
    rebuilt = f"concat('{{', array_join(transform({retained_entries}, m -> {entry_json}), ','), '}}')"
    any_present = " OR ".join(JsonField(name).present for name in field_names)
    return F.expr(
        f"IF({any_present}, regexp_replace({rebuilt}, r'{wrapper_pattern}', '$1$2'), value)"
    )


def json_type(variant: str) -> str:
    """Return SQL for the JSON type of a variant: string, number, boolean, null, object or array."""
    return f"""coalesce(
        map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
            'OBJECT', 'object', 'ARRAY', 'array')
            [substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)],
        'number')"""


@dataclass(frozen=True)
class JsonField:
    """SQL expressions for one top-level field in a DataFrame returned by `parse_json_fields`.

    Every reparse is placed inside an IF branch. If guarded only by AND, a reparse that appears
    twice would be hoisted by Spark's subexpression elimination and evaluated for every row.

    `number` also works on any other struct of strings; pass the struct's SQL expression as `within`.
    """

    name: str
    within: str = "members"

    @property
    def raw(self) -> str:
        """The field's string value as parsed by Spark; null if it is missing or JSON null."""
        return f"{self.within}.`{self.name}`"

    @property
    def present(self) -> str:
        """Whether the field exists, even if its value is JSON null."""
        has_key = f"array_contains(json_object_keys(value), '{self.name}')"
        is_ambiguous = f"{self.raw} IS NULL AND contains(value, 'null')"
        return f"IF({is_ambiguous}, {has_key}, {self.raw} IS NOT NULL)"

    def _number_like(self, pattern: str) -> str:
        """Match `raw` against a numeric pattern. A cheap comparison skips the regex for words."""
        return f"{self.raw} < ':' AND {self.raw} RLIKE r'{pattern}'"

    def _unquoted(self, condition: str) -> str:
        """Check that `condition` holds and the value is not a JSON string."""
        variant = f"from_json(value, '`{self.name}` variant').`{self.name}`"
        is_not_string = f"schema_of_variant({variant}) IS DISTINCT FROM 'STRING'"
        return f"IF({condition}, {is_not_string}, false)"

    @property
    def is_nested(self) -> str:
        """Whether the value is an object or an array."""
        return self._unquoted(
            f"startswith({self.raw}, '{{') OR startswith({self.raw}, '[')"
        )

    @property
    def is_boolean(self) -> str:
        """Whether the value is a JSON boolean (unquoted true or false)."""
        return self._unquoted(f"{self.raw} IN ('true', 'false')")

    @property
    def is_numeric(self) -> str:
        """Whether the value is a number or a numeric string."""
        return f"({self.raw} RLIKE r'{_NUMERIC_STRING_PATTERN}')"

    @property
    def written(self) -> str:
        """Like `raw`, but numbers keep their original formatting."""
        quoted = f"""regexp_replace(value, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
        original = f"from_json({quoted}, {_STRING_MAP_TYPE})['{self.name}']"
        return f"IF({self._number_like(_MAYBE_REFORMATTED_PATTERN)}, {original}, {self.raw})"

    def number(self, data_type: str) -> str:
        """Cast a number or numeric string to `data_type`, truncating if needed; otherwise null."""
        as_double = f"IF({self.is_numeric}, CAST({self.raw} AS double), NULL)"
        if data_type == "double":
            return f"IF(abs({as_double}) < double('inf'), {as_double}, NULL)"
        return f"""IF({self.raw} RLIKE r'{_NON_ZERO_INTEGER_PATTERN}',
                      try_cast({self.raw} AS {data_type}),
                      try_cast({as_double} AS {data_type}))"""

    def coerced(self, data_type: str) -> str:
        """Coerce any value to `data_type`. The result is null only if the field is missing.

        Strings keep the original text, and are empty for objects and arrays. Integers come from
        numbers, numeric strings and true, and default to 0. Booleans are true for true, "true"
        and non-zero integer literals.
        """
        if data_type == "string":
            value = f"IF({self.is_nested}, '', coalesce({self.written}, 'null'))"
        elif data_type == "boolean":
            is_non_zero_integer = self._unquoted(
                self._number_like(_NON_ZERO_INTEGER_PATTERN)
            )
            value = f"({self.raw} <=> 'true' OR {is_non_zero_integer})"
        else:
            bool_as_int = f"IF({self.is_boolean} AND {self.raw} = 'true', 1, 0)"
            value = f"coalesce({self.number(data_type)}, {bool_as_int})"
        return f"IF({self.present}, {value}, NULL)"
