"""Tests for the learning rules, using small datasets with hand-computed results."""

import pytest

from classpulse import LearningRules
from classpulse.operators import learning
from classpulse.operators.results import to_insights
from tests.rows import make_action, make_dataframe, collect_sorted_tuples

ACTIONS = [
    make_action(1, 0, "u1", "quiz_result", topic="algebra", is_correct=False),
    make_action(2, 20, "u1", "quiz_result", topic="algebra", is_correct=True),
    make_action(3, 40, "u1", "time_spent", topic="geometry", duration=119),
    make_action(4, 50, "u1", "quiz_result"),
    make_action(5, 100, "u2", "page_view", is_correct=True, duration=600),
    make_action(6, 300, "u3", "quiz_result", topic="sets", is_correct=True),
    make_action(7, 310, "u3", "quiz_result", topic="sets", is_correct=False),
    make_action(8, 320, "u4", "quiz_result", topic="sets", is_correct=True),
    make_action(9, 321, "u4", "time_spent", duration=1200),
]


@pytest.fixture(scope="module")
def actions(spark):
    return make_dataframe(spark, "activity_events", ACTIONS)


def test_summaries(actions):
    assert collect_sorted_tuples(learning.summaries(actions)) == [
        ("u1", 0, 300, 33.33, 119, 41, "geometry"),
        ("u2", 0, 300, 0.0, 0, 10, ""),
        ("u3", 300, 600, 50.0, 0, 20, ""),
        ("u4", 300, 600, 100.0, 1200, 40, ""),
    ]


def test_accuracy_is_computed_as_double_before_rounding(spark):
    rows = [
        make_action(seq, 0, "u1", "quiz_result", is_correct=seq < 23)
        for seq in range(160)
    ]
    summaries = learning.summaries(make_dataframe(spark, "activity_events", rows))
    assert collect_sorted_tuples(summaries, "accuracy") == [(14.37,)]


def test_single_action_triggers_alerts_in_four_sliding_windows(actions):
    message = "Low engagement detected in last 2 mins"
    expected = [("u2", start, start + 120, message) for start in (0, 30, 60, 90)]
    assert collect_sorted_tuples(learning.low_engagement_alerts(actions)) == expected


def test_alert_message_includes_window_duration(actions):
    rules = LearningRules(alert_seconds=300, alert_slide_seconds=300)
    alerts = learning.low_engagement_alerts(actions, rules)
    assert collect_sorted_tuples(alerts, "user_id", "alert") == [
        ("u2", "Low engagement detected in last 5 mins")
    ]


def test_every_account_gets_a_recommendation(spark, actions):
    accounts = make_dataframe(
        spark, "accounts", [{"user_id": f"u{i}"} for i in range(1, 6)]
    )
    recommendations = learning.build_recommendations(
        accounts, to_insights(learning.compute_learning_insights(actions))
    )
    _, codes, texts = zip(
        *collect_sorted_tuples(recommendations, "user_id", "code", "recommendation")
    )
    assert codes == ("REVIEW", "REVIEW", "ENGAGE", "ADVANCE", "START")
    assert "struggling with geometry." in texts[0]
    assert "struggling with recent topics." in texts[1]
