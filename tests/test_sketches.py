"""Tests that approximate aggregations stay within tolerance of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from classpulse.operators import sketches
from classpulse.plans.catalog import QUERIES
from classpulse.schemas import FOCUS_DEFAULTS
from tests.by_hand import group_rows
from tests.rows import collect_as_dicts, read_input, collect_sorted_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def fill_nulls_with_defaults(row, *columns):
    return tuple(
        FOCUS_DEFAULTS[column] if row[column] is None else row[column]
        for column in columns
    )


def test_approx_active_students_within_tolerance(spark, data_dir):
    students_by_group = defaultdict(set)
    for row in read_input(data_dir, "insights"):
        if row["type"] == "STUDENT" and row["user_id"] is not None:
            department = row["user_id"].split("_")[0]
            day = row["created_at"].date()
            students_by_group["department_day", department, day].add(row["user_id"])
            students_by_group["department", department, None].add(row["user_id"])
            students_by_group["day", None, day].add(row["user_id"])
            students_by_group["total", None, None].add(row["user_id"])
    rows = collect_sorted_tuples(QUERIES["approx_active_students"](spark, data_dir))
    assert Counter(row[:3] for row in rows) == Counter(students_by_group.keys())
    assert all(
        is_within_tolerance(row[3], len(students_by_group[row[:3]])) for row in rows
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    insights_df = spark.range(1_000_000).selectExpr(
        "'STUDENT' AS type",
        "concat('IT_', id) AS user_id",
        "timestamp_seconds(0) AS created_at",
    )
    sketches_df = sketches.build_student_sketches(insights_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert all(
        is_within_tolerance(row.students, 1_000_000)
        for row in sketches.estimate_active_students(sketches_df).collect()
    )


def test_approx_rolling_learners_within_tolerance(spark, data_dir):
    events = read_input(data_dir, "activity_events")
    user_days = {
        (e["user_id"], e["ts"].date()) for e in events if e["user_id"] is not None
    }
    first_day = min(day for _, day in user_days)
    last_day = max(day for _, day in user_days)
    rows = collect_sorted_tuples(QUERIES["approx_rolling_learners"](spark, data_dir))
    expected_dates = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    assert [row[0] for row in rows] == expected_dates
    for as_of_date, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 28), strict=True):
            active_users = {
                user
                for user, day in user_days
                if 0 <= (as_of_date - day).days < window_days
            }
            assert is_within_tolerance(estimate, len(active_users))


def test_approx_time_quantiles_within_rank_error(spark, data_dir):
    timed_answers = [
        row
        for row in read_input(data_dir, "focus_events")
        if row["time_spent"] is not None
    ]
    groups = group_rows(
        timed_answers,
        lambda row: fill_nulls_with_defaults(row, "department", "year", "correct"),
    )
    rows = collect_sorted_tuples(QUERIES["approx_time_quantiles"](spark, data_dir))
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        durations = sorted(answer["time_spent"] for answer in groups[row[:3]])
        assert row[3:5] == (
            len(durations),
            sum(duration > 120 for duration in durations),
        )
        for estimate, quantile in zip(row[5:], (0.1, 0.5, 0.9, 0.99), strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(durations)))
            assert (
                estimate
                in durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(durations))
                ]
            )


def test_approx_heavy_logins_finds_heavy_hitters(spark, data_dir):
    answers = read_input(data_dir, "focus_events")
    answers_by_week = group_rows(
        answers, lambda row: row["ts"].date() - timedelta(row["ts"].weekday())
    )
    rows = collect_as_dicts(QUERIES["approx_heavy_logins"](spark, data_dir))
    results_by_week = group_rows(rows, lambda row: row["week_start"])
    assert results_by_week.keys() == answers_by_week.keys()
    for week, heavy_hitters in results_by_week.items():
        exact_counts = Counter(
            fill_nulls_with_defaults(row, "user_id")[0] for row in answers_by_week[week]
        )
        one_percent = exact_counts.total() / 100
        assert {r["user_id"] for r in heavy_hitters} >= {
            u for u, n in exact_counts.items() if n >= 2 * one_percent
        }
        for row in heavy_hitters:
            assert row["week_events"] == exact_counts.total()
            assert (
                abs(row["events"] - exact_counts[row["user_id"]])
                <= one_percent
                <= exact_counts[row["user_id"]]
            )
