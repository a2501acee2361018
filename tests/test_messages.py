"""Tests for JSON validation, coercion, enrichment and encoding. All malformed input is synthetic."""

import json
import random
from decimal import Decimal

import pytest

from classpulse.operators import messages
from classpulse.operators.results import flatten_results
from classpulse.plans.catalog import QUERIES
from classpulse.schemas import RESULT_FIELDS_BY_TYPE
from tests.rows import (
    timestamp_at,
    collect_as_dicts,
    make_dataframe,
    read_input,
    texts_to_messages,
    collect_sorted_tuples,
)

# Each case is (JSON value, expected string, expected integer, expected boolean).
COERCION_CASES = [
    ("null", "null", 0, False),
    ("true", "true", 1, True),
    ("false", "false", 0, False),
    ('"true"', "true", 0, True),
    ('"TRUE"', "TRUE", 0, False),
    ('"yes"', "yes", 0, False),
    ('""', "", 0, False),
    ("0", "0", 0, False),
    ("-0", "-0", 0, False),
    ("2", "2", 2, True),
    ("-2", "-2", -2, True),
    ('"3"', "3", 3, False),
    ("1.0", "1.0", 1, False),
    ("1.50", "1.50", 1, False),
    ("-3.9", "-3.9", -3, False),
    ('"3.90"', "3.90", 3, False),
    ("12345678.5", "12345678.5", 12345678, False),
    ("0.0000001", "0.0000001", 0, False),
    ("1e2", "1e2", 100, False),
    ("9007199254740993", "9007199254740993", 9007199254740993, True),
    ("1" + "0" * 40, "1" + "0" * 40, 0, True),
    ('"1d"', "1d", 0, False),
    ('"NaN"', "NaN", 0, False),
    ('{"a":1}', "", 0, False),
    ("[1]", "", 0, False),
    ('"[1]"', "[1]", 0, False),
    (r'"{\"a\":1}"', '{"a":1}', 0, False),
    (r'"é\n\\😀"', "é\n\\😀", 0, False),
]


def raw(spark, values):
    return make_dataframe(spark, "focus_messages", texts_to_messages(values))


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_constant=reject_constant,
        parse_float=lambda x: Decimal(x).as_tuple(),
    )


def get_expected_rejection_reason(text):
    if text is None or not text.strip(" \t\r\n"):
        return "empty"
    try:
        return None if isinstance(strict_loads(text), dict) else "not_object"
    except ValueError:
        return "invalid_json"


def test_fields_are_coerced(spark):
    values = [
        f'{{"note":"7.0 \\" 8","user_id":{value},"time_spent":{value},"correct":{value}}}'
        for value, *_ in COERCION_CASES
    ]
    events = messages.parse_focus_events(raw(spark, values))
    expected = [(seq, *coerced) for seq, (_, *coerced) in enumerate(COERCION_CASES)]
    assert (
        collect_sorted_tuples(events, "seq", "user_id", "time_spent", "correct")
        == expected
    )


def test_defaults_apply_only_to_missing_fields(spark):
    values = [
        '{"User_Id":"x","client":{"user_id":"y"}}',
        r'{"user_id":null,"year":null}',
    ]
    assert collect_sorted_tuples(messages.parse_focus_events(raw(spark, values))) == [
        (0, 0, "unknown", "UNKNOWN", 1, "A", "unknown", 0, False),
        (1, 1, "null", "UNKNOWN", 0, "A", "unknown", 0, False),
    ]
    assert collect_sorted_tuples(
        messages.parse_activity_events(raw(spark, values))
    ) == [(1, 1, "null", "", None, False, None)]


def test_parser_handles_pathological_messages(spark):
    values = [
        '{"user_id":"a","user_id":"b"}',
        '{"year":99999999999,"time_spent":1e999}',
        '{"note":"' + '\\"1.5 ' * 100_000 + '","user_id":2.50}',
        '{"user_id":' + "[" * 500 + "]" * 500 + "}",
    ]
    events = collect_sorted_tuples(
        messages.parse_focus_events(raw(spark, values)), "seq", "user_id", "year"
    )
    assert events[0][1] in ("a", "b")
    assert events[1:] == [(1, "unknown", 0), (2, "2.50", 1), (3, "", 1)]


def test_validation_matches_strict_parser(spark):
    values = [
        None,
        "",
        " \t\r\n",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "1,2",
        "[1",
        '{"a":1,}',
    ]
    values += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        "{a:1}",
        "{}//",
        '""',
        "﻿{}",
    ]
    values += ['{"a":"\n}', '{"a":"\\]}', '{}],"x":[{}']
    rng = random.Random(1)
    seeds = [
        '{"a":[1,-2.5e3,{"b":null}],"c":"x\\"y","d":true}',
        '[{"a":1},2]',
        '"text"',
        " 17 ",
    ]
    seeds.append('{"a":-10.5,"c":"x y","user_id":true}')
    for _ in range(8000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[],:\"\\ \n0.e-x'"]
            )
        values.append("".join(chars))
    reasons = dict(
        collect_sorted_tuples(
            messages.validate_messages(raw(spark, values), ["a", "c"]),
            "value",
            "reason",
        )
    )
    assert reasons == {value: get_expected_rejection_reason(value) for value in values}
    quarantined = dict(
        collect_sorted_tuples(
            messages.find_malformed_answers(raw(spark, values)), "value", "reason"
        )
    )
    assert quarantined == {value: reason for value, reason in reasons.items() if reason}
    rejected_activity = messages.filter_rejected(
        messages.validate_activity(raw(spark, values))
    )
    assert collect_sorted_tuples(
        messages.find_malformed_activity(raw(spark, values))
    ) == collect_sorted_tuples(rejected_activity)


def test_results_are_cast_or_rejected(spark):
    values = [
        '{"accuracy":"0.50","user_id":7.10,"is_at_risk":"yes","reasons":["a",null,"b"]}',
        '{"accuracy":"","user_id":true,"is_at_risk":0,"reasons":"alone","distribution":7}',
        '{"accuracy":null,"user_id":"{x}","is_at_risk":null,"created_at":"never"}',
        '{"accuracy":"n/a"}',
        '{"accuracy":"Infinity"}',
        '{"status":{"code":1}}',
        '{"is_at_risk":"maybe"}',
    ]
    validated = messages.validate_results(raw(spark, values))
    columns = ("created_at", "accuracy", "user_id", "is_at_risk", "reasons")
    assert collect_sorted_tuples(
        flatten_results(messages.filter_valid(validated)), *columns
    ) == [
        (0, 0.5, "7.10", True, "a|b"),
        (1, None, "true", False, "alone"),
        (2, None, "{x}", False, ""),
    ]
    assert collect_sorted_tuples(
        messages.filter_rejected(validated), "seq", "reason"
    ) == [
        (3, "bad_accuracy"),
        (4, "bad_accuracy"),
        (5, "bad_status"),
        (6, "bad_is_at_risk"),
    ]


def test_distribution_keeps_valid_counts(spark):
    values = ['{"distribution":{"high":"3","medium":"some","low":2,"other":1}}']
    insights = flatten_results(messages.conform_insights(raw(spark, values)))
    assert collect_sorted_tuples(insights, "high", "medium", "low") == [(3, None, 2)]


def get_expected_publish_result(request):
    body = request["body"] or "{}"
    if get_expected_rejection_reason(body):
        return "bad_body", None
    if request["auth_user_id"] is None:
        return "unauthorized", None
    received_at = (
        request["received_at"].isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    metadata = {"user_id": request["auth_user_id"], "timestamp": received_at}
    return "published", strict_loads(body) | metadata


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_intake_publishes_every_valid_request(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_as_dicts(QUERIES["activity_intake_job"](spark, data_dir))
    requests_by_id = {
        row["request_id"]: row for row in read_input(data_dir, "activity_requests")
    }
    assert sorted(row["request_id"] for row in rows) == sorted(requests_by_id)
    for row in rows:
        outcome, event = get_expected_publish_result(requests_by_id[row["request_id"]])
        assert (row["outcome"], row["value"] and strict_loads(row["value"])) == (
            outcome,
            event,
        )
        summary = (
            (event["user_id"], event["timestamp"], len(event)) if event else (None,) * 3
        )
        assert (row["user_id"], row["stamped_at"], row["members"]) == summary


def drop_null_and_false_fields(fields):
    return {
        name: drop_null_and_false_fields(value) if isinstance(value, dict) else value
        for name, value in fields.items()
        if value is not None and value is not False
    }


def test_numeric_strings_in_distribution_are_cast_to_numbers(spark):
    values = ['{"distribution":{"high":3.0,"medium":"2.0","low":"1e1"}}', "{}"]
    insights = messages.conform_insights(
        make_dataframe(spark, "result_messages", texts_to_messages(values))
    )
    assert [row.distribution for row in insights.collect()] == [(3, 2, 10), None]
