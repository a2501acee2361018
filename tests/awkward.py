"""A small edge-case dataset with ties, boundaries, nulls, duplicates, hot keys and malformed text.

All IDs and corrupted text are synthetic.
"""

import json
import random

from classpulse.functions.scores import STATUSES
from classpulse.schemas import RESULT_FIELDS_BY_TYPE
from tests.rows import DAY_SECONDS, make_action, to_message, timestamp_at, make_insight

# The first value in each list is repeated to create a hot key.
STUDENTS = ["AERO_2_A_7"] * 8 + [
    *(
        "AERO_2_A_8",
        "AERO_2_A_9",
        "AERO_2_A_10",
        "AERO_2_AB_7",
        "AERO_2_A_",
        "aero_2_a_7",
    ),
    *("BIOT_1_A_1", 'BIOT_1_A_"\\1', "BIOT_1_A_1\n", "é_1", "é_1", "￮_1", "😀_1"),
    *("unknown", "plain", "_", "", None),
]
LEARNERS = ["a1"] * 4 + ["a2", "a3", "A1", ' a"1', "組", "", None]
TOPICS = ["gears"] * 4 + ["tides", "soils", "Gears", "100% $1", "", None, None]
SECTIONS = ["AERO-2-A"] * 4 + [
    "AERO-2-AB",
    "BIOT-1-A",
    "AERO_2-A",
    "A.RO",
    "é",
    "",
    None,
]
DEPARTMENTS = ["AERO"] * 5 + ["BIOT", "aero", "UNKNOWN", "", None]
MENTORS = ["m1"] * 3 + ["m2", "M1", "unknown", None]
TYPES = (
    ["STUDENT"] * 4
    + ["MENTOR_ALERT", *RESULT_FIELDS_BY_TYPE] * 2
    + ["student", "x" * 300, "", None]
)
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    '{"user_id":"a',
    "{'user_id':1}",
    "ping",
    "[{}]",
    "17",
    "null",
    "{}",
]
MISTYPED_VALUES = [
    None,
    True,
    0,
    2,
    3.9,
    "3",
    "-3.9",
    "true",
    "yes",
    "soon",
    "",
    {"a": 1},
    [1],
]


def _random_boundary_second(rng: random.Random) -> float:
    """Return an offset in seconds at or near a window, minute, session gap, day or week boundary."""
    day = rng.choice([0, 0, 0, 1, 7, 21]) * DAY_SECONDS
    offset = rng.choice([0, 5, 10, 20, 30, 60, 120, 240, 300, 600, 2400, 4200])
    return day + offset + rng.choice([0, 0, 0, -1e-6, 1e-6, 2.5])


def _answer(rng: random.Random, seq: int) -> dict:
    return {
        "seq": seq,
        "ts": timestamp_at(_random_boundary_second(rng)),
        "user_id": rng.choice(STUDENTS),
        "department": rng.choice(DEPARTMENTS),
        "year": rng.choice([2, 2, 2, 2, 1, -1, None]),
        "section": rng.choice(["A", "A", "A", "AB", "", None]),
        "mentor_id": rng.choice(MENTORS),
        "time_spent": rng.choice([10, 40, 60, 119, 120, 121, 0, -45, 2**40, None]),
        "correct": rng.choice([True, True, False, False, None]),
    }


def _random_action(rng: random.Random, seq: int) -> dict:
    return make_action(
        seq,
        _random_boundary_second(rng),
        rng.choice(LEARNERS),
        rng.choice(
            ["quiz_result"] * 3 + ["time_spent", "page_view", "Quiz_Result", None]
        ),
        topic=rng.choice(TOPICS),
        is_correct=rng.choice([True, True, False, False, None]),
        duration=rng.choice([59, 60, 119, -90, 0, 2**31 - 1, None]),
    )


def _random_insight(rng: random.Random, insight_id: int) -> dict:
    result_type = rng.choice(TYPES)
    is_learning_result = result_type in ("analytics", "alert")
    field_choices = {
        "user_id": LEARNERS if is_learning_result else STUDENTS,
        "section_id": SECTIONS,
        "section": SECTIONS,
        "department": DEPARTMENTS,
        "mentor_id": MENTORS,
        "accuracy": [0.0, 49.99, 50.0, 100.0, None],
        "focus_index": [0.0, 0.125, 0.29, 0.49, 0.5, 1.0, None],
        "focus_score": [20, 70, 70, 100, None],
        "status": [*STATUSES, "high_focus", None],
        "trend": ["IMPROVING", "DECLINING", "STABLE", None],
        "is_at_risk": [True, True, False, None],
        "reasons": [[], ["Low Focus Index"], ["a", None, "b"], None],
        "severity": ["CRITICAL", "WARNING", "critical", None],
        "message": ["hello", 'say "é"\\', "", None],
        "distribution": [{"high": 1, "medium": 0, "low": 2}, {"high": 1}, {}, None],
        "time_spent": [0, 61, None],
        "engagement_score": [29, 30, 400, None],
        "weak_topic": TOPICS,
        "alert": ["quiet", None],
    }
    fields = {
        name: rng.choice(field_choices[name])
        for name in RESULT_FIELDS_BY_TYPE.get(result_type, field_choices)
    }
    return make_insight(insight_id, _random_boundary_second(rng), result_type, **fields)


def _to_fuzzed_message(rng: random.Random, event: dict) -> dict:
    message = to_message(event)
    random_value = rng.random()
    payload = json.loads(message["value"])
    if random_value < 0.08:
        message["value"] = rng.choice(MALFORMED_PAYLOADS)
    elif random_value < 0.3 and (
        field_names := sorted(payload.keys() - {"reasons", "distribution"})
    ):
        payload[rng.choice(field_names)] = rng.choice(MISTYPED_VALUES)
        message["value"] = json.dumps(
            {"client": {"user_id": "device"}, **payload}, indent=1
        )
    return message


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every standard input, keyed by dataset name."""
    rng = random.Random(seed)

    def simulate_arrival_order(rows: list[dict]) -> list[dict]:
        """Assign `seq` by event time plus a random delay so some rows are late, then shuffle."""
        rows.sort(
            key=lambda row: row["ts"].timestamp()
            + rng.choice([0] * 6 + [8, 400, 2 * DAY_SECONDS])
        )
        return rng.sample(
            [{**row, "seq": 3 * index} for index, row in enumerate(rows)], len(rows)
        )

    answers = simulate_arrival_order([_answer(rng, 0) for _ in range(700)])
    lapsed = make_action(0, 0, "lapsed", topic="gears")
    late_starter = make_action(0, 7 * DAY_SECONDS, "a4")
    actions = simulate_arrival_order(
        [lapsed, late_starter, *(_random_action(rng, 0) for _ in range(500))]
    )
    insights = [_random_insight(rng, insight_id) for insight_id in range(900)]
    insights += [
        {
            **row,
            "insight_id": 1000 + index,
            "created_at": timestamp_at(_random_boundary_second(rng) % 600),
        }
        for index, row in enumerate(insights[:3] * 20)
    ]
    requests = [
        {
            "request_id": event["seq"],
            "received_at": event["ts"],
            "auth_user_id": rng.choice(LEARNERS),
            "body": _to_fuzzed_message(rng, event)["value"],
        }
        for event in actions
    ]
    account_ids = ["a1", "a2", "a3", "組", "", "lapsed", "never"]
    return {
        "focus_events": answers + answers[:30] + answers[:1] * 50,
        "activity_events": actions + actions[:30] + actions[:1] * 50,
        "insights": insights,
        "focus_messages": [_to_fuzzed_message(rng, event) for event in answers],
        "activity_messages": [_to_fuzzed_message(rng, event) for event in actions],
        "result_messages": [_to_fuzzed_message(rng, row) for row in insights],
        "activity_requests": requests,
        "accounts": [
            {"user_id": user_id, "username": f"user {index}", "points": index or None}
            for index, user_id in enumerate(account_ids)
        ],
        "departments": [
            {"department": name, "list_order": position}
            for position, name in enumerate(["BIOT", "AERO", "GEOM"], 1)
        ],
    }
