"""Tests for the focus rules and dashboard, using small datasets with hand-computed results."""

import pytest
from pyspark.sql import functions as F

from classpulse import FocusRules
from classpulse.operators import dashboard, focus
from classpulse.operators.insights import compute_global_kpis
from classpulse.operators.results import to_insights, flatten_results
from tests.rows import make_answer, timestamp_at, make_dataframe, collect_sorted_tuples

ANSWERS = [
    make_answer(1, 0, "CSE_1_A_1", 120, True),
    make_answer(2, 4, "CSE_1_A_2", 10, False),
    make_answer(3, 9, "CSE_1_A_1", 60, False),
    make_answer(4, 10, "CSE_1_A_1", 200, True),
    make_answer(5, 12, "CSE_1_A_2", 120, False),
    make_answer(6, 15, "CSE_1_A_2", 120, False),
    make_answer(7, 16, "CSE_2_B_1", 20, True),
    make_answer(8, 17, "CSE_2_B_1", 20, False),
    make_answer(9, 18, "IT_1_A_1", 0, True),
    make_answer(10, 40, "CSE_1_A_2", 30, False),
    make_answer(11, 41, "IT_1_A_1", 19, True),
    make_answer(12, 42, "IT_1_A_1", 19, False),
    make_answer(13, 50, "CSE_1_A_2", 60, True),
]


@pytest.fixture(scope="module")
def answers(spark):
    return make_dataframe(spark, "focus_events", ANSWERS)


@pytest.fixture(scope="module")
def insights(spark, answers):
    return spark.createDataFrame(
        to_insights(focus.compute_focus_insights(answers)).toArrow()
    )


def create_windowed_answers(spark, *window_counts):
    """Create answers for one student, with one window per (correct, total) count pair."""
    outcomes = [
        (10 * window, i < correct)
        for window, (correct, total) in enumerate(window_counts)
        for i in range(total)
    ]
    rows = [
        make_answer(seq, second, "IT_1_A_1", 0, is_correct)
        for seq, (second, is_correct) in enumerate(outcomes)
    ]
    return make_dataframe(spark, "focus_events", rows)


def test_student_scores_trends_and_risk(answers):
    columns = (
        "window_start",
        "user_id",
        "accuracy",
        "focus_score",
        "status",
        "trend",
        "is_at_risk",
    )
    assert collect_sorted_tuples(focus.compute_student_trends(answers), *columns) == [
        (0, "CSE_1_A_1", 0.5, 57, "MEDIUM_FOCUS", "STABLE", False),
        (0, "CSE_1_A_2", 0.0, 20, "LOW_FOCUS", "STABLE", False),
        (10, "CSE_1_A_1", 1.0, 100, "HIGH_FOCUS", "IMPROVING", False),
        (10, "CSE_1_A_2", 0.0, 30, "LOW_FOCUS", "STABLE", True),
        (10, "CSE_2_B_1", 0.5, 40, "MEDIUM_FOCUS", "STABLE", False),
        (10, "IT_1_A_1", 1.0, 70, "HIGH_FOCUS", "STABLE", False),
        (40, "CSE_1_A_2", 0.0, 20, "LOW_FOCUS", "STABLE", True),
        (40, "IT_1_A_1", 0.5, 39, "LOW_FOCUS", "DECLINING", False),
        (50, "CSE_1_A_2", 1.0, 85, "HIGH_FOCUS", "IMPROVING", False),
    ]


def test_section_trends_and_reasons(answers):
    columns = (
        "window_start",
        "section_id",
        "focus_index",
        "high",
        "low",
        "trend",
        "reasons",
    )
    assert collect_sorted_tuples(
        flatten_results(focus.compute_section_trends(answers)), *columns
    ) == [
        (0, "CSE-1-A", 0.33, 1, 2, "STABLE", "Low Focus Index"),
        (10, "CSE-1-A", 0.33, 1, 2, "STABLE", "Low Focus Index"),
        (10, "CSE-2-B", 0.5, 1, 1, "STABLE", ""),
        (10, "IT-1-A", 1.0, 1, 0, "STABLE", ""),
        (
            40,
            "CSE-1-A",
            0.0,
            0,
            1,
            "DECLINING",
            "Low Focus Index|Performance Declining",
        ),
        (40, "IT-1-A", 0.5, 1, 1, "DECLINING", "Performance Declining"),
        (50, "CSE-1-A", 1.0, 1, 0, "IMPROVING", ""),
    ]


def test_low_or_declining_focus_triggers_mentor_alerts(answers):
    alerts = focus.build_mentor_alerts(focus.compute_section_trends(answers))
    assert collect_sorted_tuples(alerts, "window_start", "severity", "message") == [
        (0, "WARNING", "Section CSE-1-A focus index is 33% with STABLE trend."),
        (10, "WARNING", "Section CSE-1-A focus index is 33% with STABLE trend."),
        (40, "CRITICAL", "Section CSE-1-A focus index is 0% with DECLINING trend."),
        (40, "WARNING", "Section IT-1-A focus index is 50% with DECLINING trend."),
    ]


def test_rounds_half_up_before_applying_thresholds(spark):
    events = create_windowed_answers(spark, (1, 8), (79, 200), (23, 40))
    students = focus.compute_student_trends(events)
    assert collect_sorted_tuples(students, "accuracy") == [(0.13,), (0.4,), (0.58,)]
    assert students.filter("is_at_risk").isEmpty()


def test_percentages_are_truncated_doubles(spark):
    events = create_windowed_answers(spark, (29, 100), (59, 200), (29, 50))
    departments = focus.aggregate_department_windows(
        focus.to_windowed_answer_counts(events)
    )
    assert collect_sorted_tuples(departments, "focus_index") == [(28,), (29,), (57,)]
    assert collect_sorted_tuples(
        focus.build_mentor_alerts(focus.compute_section_trends(events)),
        "severity",
        "message",
    ) == [
        ("CRITICAL", "Section IT-1-A focus index is 28% with STABLE trend."),
        ("WARNING", "Section IT-1-A focus index is 30% with IMPROVING trend."),
    ]


@pytest.mark.parametrize(
    ("times", "right", "score"),
    [
        ([40] + [0] * 11, 11, 64),
        ([2**63 - 1] * 3, 3, 100),
        ([-(2**63)] * 3, 3, 20),
        ([2**62, 180, -(2**62)], 3, 85),
    ],
)
def test_score_arithmetic(spark, times, right, score):
    rows = [
        make_answer(seq, 0, "IT_1_A_1", time_spent, seq < right)
        for seq, time_spent in enumerate(times)
    ]
    students = focus.compute_student_trends(make_dataframe(spark, "focus_events", rows))
    assert collect_sorted_tuples(students, "focus_score") == [(score,)]


def test_selects_latest_mentor_by_timestamp_then_seq(spark):
    rows = [
        make_answer(2**63 - 1, 1, "IT_1_A_1", 0, True, mentor_id="earlier"),
        make_answer(-(2**63), 1.000001, "IT_1_A_1", 0, True, mentor_id="overtaken"),
        make_answer(-(2**63) + 1, 1.000001, "IT_1_A_1", 0, True, mentor_id="last"),
    ]
    sections = focus.compute_section_trends(make_dataframe(spark, "focus_events", rows))
    assert collect_sorted_tuples(sections, "mentor_id") == [("last",)]


def test_rules_are_configurable(answers):
    at_risk = focus.compute_student_trends(answers, FocusRules(risk_streak=3)).filter(
        "is_at_risk"
    )
    assert collect_sorted_tuples(at_risk, "user_id", "window_start") == [
        ("CSE_1_A_2", 40)
    ]
    assert (
        focus.compute_student_trends(answers, FocusRules(window_seconds=60)).count()
        == 4
    )


@pytest.mark.parametrize("streak", [1, 2, 4])
@pytest.mark.parametrize("cut", [10, 30, 50])
def test_incremental_trends_match_full_computation(spark, streak, cut):
    rules = FocusRules(risk_streak=streak)
    events = create_windowed_answers(
        spark, (0, 1), (1, 3), (0, 1), (0, 1), (1, 1), (0, 1), (1, 4)
    )
    full_trends = focus.compute_student_trends(events, rules)
    assert collect_sorted_tuples(
        full_trends, "window_start", "low_streak", "is_at_risk"
    ) == [
        (10 * i, length, length >= streak)
        for i, length in enumerate([1, 2, 3, 4, 0, 1, 2])
    ]
    since_cutoff = F.col("window_start") >= timestamp_at(cut)
    windows = focus.aggregate_student_windows(
        focus.to_windowed_answer_counts(events)
    ).filter(since_cutoff)
    incremental_trends = focus.with_student_trend(
        windows, rules, full_trends.filter(full_trends.window_end == timestamp_at(cut))
    )
    assert collect_sorted_tuples(incremental_trends) == collect_sorted_tuples(
        full_trends.filter(since_cutoff)
    )


@pytest.mark.parametrize(
    ("second", "figures"),
    [
        (10, (2, 33, 0)),
        (60, (4, 323 / 6, 2)),
        (80, (4, 323 / 6, 2)),
        (81, (4, 323 / 6, 1)),
    ],
)
def test_global_kpis_as_of_timestamp(insights, second, figures):
    assert collect_sorted_tuples(
        compute_global_kpis(insights, timestamp_at(second))
    ) == [(second, *figures)]


def test_dashboard_views_of_computed_results(insights):
    assert insights.select("insight_id").distinct().count() == 26
    assert collect_sorted_tuples(dashboard.get_top_department(insights)) == [
        ("CSE", 100)
    ]
    assert collect_sorted_tuples(
        dashboard.build_leaderboard(insights, 3), "rank", "user_id", "focus_score"
    ) == [
        (1, "CSE_1_A_1", 100),
        (2, "CSE_1_A_2", 85),
        (3, "CSE_2_B_1", 40),
    ]
    assert collect_sorted_tuples(
        dashboard.recent_alerts(insights), "rank", "section", "created_at"
    ) == [
        (1, "CSE-1-A", 50),
        (2, "IT-1-A", 50),
        (3, "CSE-1-A", 20),
        (4, "CSE-1-A", 10),
    ]


def test_section_lookup_matches_literal_prefix(insights):
    roster = dashboard.section_rosters(insights, "CSE-1-A")
    assert collect_sorted_tuples(roster, "rank", "user_id") == [
        (1, "CSE_1_A_1"),
        (2, "CSE_1_A_2"),
    ]
    assert dashboard.section_rosters(insights, "CSE").count() == 3
    assert dashboard.section_rosters(insights, "C.E-1-A").count() == 0
    assert dashboard.section_rosters(insights, "1-A").count() == 0
    assert dashboard.section_rosters(insights, "1-A", anywhere=True).count() == 3
