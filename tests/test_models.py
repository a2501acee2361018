"""Tests that check models against brute-force reference solutions and a one-week holdout set."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from classpulse.models.ability import fit_ratings, assign_shards
from classpulse.models.mastery import topic_mastery
from classpulse.models.predictions import predict_low_focus_days
from classpulse.models.segments import student_segments
from classpulse.models.topic_flow import compute_topic_flow
from classpulse.plans.catalog import QUERIES
from classpulse.session import Workspace
from classpulse.sources.datasets import load
from tests.by_hand import group_rows, sort_and_deduplicate_events
from tests.rows import (
    make_action,
    make_answer,
    collect_as_dicts,
    make_dataframe,
    read_input,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_events_with_user_and_topic(events):
    return [
        e
        for e in sort_and_deduplicate_events(events)
        if None not in (e["user_id"], e["topic"])
    ]


def get_quiz_results(events):
    return [
        event
        for event in filter_events_with_user_and_topic(events)
        if event["event_type"] == "quiz_result"
    ]


def get_last_week_start(events):
    return max(event["ts"] for event in events).date() - timedelta(days=6)


def compute_roc_auc(rows, label_col):
    ranks = pd.Series([row["probability"] for row in rows]).rank()
    is_positive = np.array([row[label_col] for row in rows])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def compute_squared_error_ratio(rows, label_col, base_rate):
    model_error = sum((row[label_col] - row["probability"]) ** 2 for row in rows)
    return model_error / sum((row[label_col] - base_rate) ** 2 for row in rows)


def check_mastery(result, events):
    histories = group_rows(
        get_quiz_results(events), lambda quiz: (quiz["user_id"], quiz["topic"])
    )
    rows = collect_as_dicts(result)
    assert len(rows) == len(histories)
    for row in rows:
        history = histories[row["user_id"], row["topic"]]
        mastery = 0.3
        for quiz in history:
            p_if_mastered, p_if_unmastered = (
                (0.9, 0.2) if quiz["is_correct"] else (0.1, 0.8)
            )
            posterior = (
                p_if_mastered
                * mastery
                / (p_if_mastered * mastery + p_if_unmastered * (1 - mastery))
            )
            mastery = 0.98 * posterior + 0.1 * (1 - posterior)
        assert (row["quizzes"], row["last_quiz_at"]) == (
            len(history),
            history[-1]["ts"],
        )
        assert row["mastery"] == pytest.approx(mastery, rel=1e-11)


def test_mastery(spark, data_dir):
    result = QUERIES["topic_mastery"](spark, data_dir)
    check_mastery(result, read_input(data_dir, "activity_events"))


@pytest.mark.usefixtures("slicing")
def test_mastery_with_history_spanning_many_blocks_and_slices(spark):
    rng = random.Random(5)
    events = [
        make_action(
            seq,
            rng.randrange(99),
            "u",
            "quiz_result",
            topic="t",
            is_correct=rng.random() < 0.5,
        )
        for seq in range(40_000)
    ]
    check_mastery(
        topic_mastery(make_dataframe(spark, "activity_events", events)), events
    )


def check_topic_flow(result, events, damping):
    topics = sorted(
        {event["topic"] for event in filter_events_with_user_and_topic(events)}
    )
    transition_counts = np.zeros((len(topics), len(topics)))
    for user_events in group_rows(
        filter_events_with_user_and_topic(events), lambda event: event["user_id"]
    ).values():
        for prev, curr in pairwise(user_events):
            if prev["topic"] != curr["topic"] and curr["ts"] - prev["ts"] <= timedelta(
                minutes=30
            ):
                transition_counts[
                    topics.index(prev["topic"]), topics.index(curr["topic"])
                ] += 1
    edge_weights = np.where(
        transition_counts.any(axis=1, keepdims=True), transition_counts, 1
    )
    transition_matrix = damping * edge_weights / edge_weights.sum(
        axis=1, keepdims=True
    ) + (1 - damping) / len(topics)
    names, incoming, outgoing, scores = map(list, zip(*collect_sorted_tuples(result)))
    assert (names, incoming, outgoing) == (
        topics,
        list(transition_counts.sum(0)),
        list(transition_counts.sum(1)),
    )
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-4
    )


def test_topic_flow(spark, data_dir):
    result = QUERIES["topic_flow_rank"](spark, data_dir)
    check_topic_flow(result, read_input(data_dir, "activity_events"), 0.85)


@pytest.mark.usefixtures("slicing")
def test_topic_flow_with_hot_keys_and_custom_damping(spark, awkward_dir):
    events = load(spark, awkward_dir, "activity_events")
    result = compute_topic_flow(events, damping=0.4)
    check_topic_flow(result, read_input(awkward_dir, "activity_events"), 0.4)


def check_ratings(result, events):
    rows = collect_as_dicts(result)
    column_index = {(row["kind"], row["name"]): i for i, row in enumerate(rows)}
    attempts = get_quiz_results(events)
    design = np.zeros((len(attempts), len(rows)))
    for i, quiz in enumerate(attempts):
        design[
            i,
            [
                column_index["learner", quiz["user_id"]],
                column_index["topic", quiz["topic"]],
            ],
        ] = (1, -1)
    labels = np.array([bool(quiz["is_correct"]) for quiz in attempts])
    coefficients = np.zeros(len(rows))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(rows)
        )
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + coefficients
        )
    assert [row["quizzes"] for row in rows] == list(np.abs(design).sum(axis=0))
    assert [row["strength"] for row in rows] == pytest.approx(
        np.exp(coefficients), rel=0.002
    )


def test_ratings(spark, data_dir):
    result = QUERIES["ability_and_difficulty"](spark, data_dir)
    check_ratings(result, read_input(data_dir, "activity_events"))


@pytest.mark.parametrize("unrelated_topics", [0, 150_000])
def test_ratings_with_disconnected_learner_topic_pairs(spark, unrelated_topics):
    events = spark.range(200_000 + unrelated_topics).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS ts",
        "'quiz_result' AS event_type",
        "string(IF(id < 200000, id % 2, id)) AS user_id",
        "user_id AS topic",
        "(id div 2 % 10 = 0) = (id % 2 = 1) AS is_correct",
    )
    strengths = collect_sorted_tuples(
        fit_ratings(events).where("name IN ('0', '1')"), "kind", "name", "strength"
    )
    assert [row[-1] for row in strengths] == pytest.approx(
        [3, 1 / 3, 1 / 3, 3], rel=0.002
    )


def test_hot_topic_join_key_is_sharded(spark):
    quiz_counts = spark.range(12_000).selectExpr(
        "'L' || id AS learner", "'T' || IF(id < 9000, 0, id) AS topic", "1L AS quizzes"
    )
    with Workspace(spark) as workspace:
        nodes, sharded = assign_shards(quiz_counts, workspace)
        assert collect_sorted_tuples(nodes.where("shards > 1"), "node", "shards") == [
            ("T0", 3)
        ]
        shard_sizes = [
            row["count"]
            for row in sharded.groupBy("topic", "topic_shard").count().collect()
        ]
    assert sum(shard_sizes) == 12_000 and max(shard_sizes) < 3300


def test_ratings_with_all_correct_all_incorrect_and_isolated_learners(spark):
    answers = [("ace", "easy", True)] * 3000
    answers += [("lost", "easy", False), ("lost", "hard", False)] * 50
    answers += [("alone", "niche", i % 4 > 0) for i in range(20_000)]
    events = [
        make_action(seq, 0, user, "quiz_result", topic=topic, is_correct=is_correct)
        for seq, (user, topic, is_correct) in enumerate(answers)
    ]
    check_ratings(fit_ratings(make_dataframe(spark, "activity_events", events)), events)


def test_low_focus_day_predictions(spark, data_dir, sample_dir):
    events = read_input(data_dir, "focus_events")
    holdout_start = get_last_week_start(events)
    events_with_user = [event for event in events if event["user_id"] is not None]
    labels = {
        key: sum(bool(row["correct"]) for row in rows) / len(rows) < 0.4
        for key, rows in group_rows(
            events_with_user, lambda e: (e["user_id"], e["ts"].date())
        ).items()
    }
    first_day = dict(sorted(labels, reverse=True))
    result = QUERIES["predict_low_day"](spark, data_dir)
    assert collect_sorted_tuples(result, "user_id", "day", "is_low") == sorted(
        (user, day, labels[user, day])
        for user, day in labels
        if day >= holdout_start and day > first_day[user]
    )
    rows = collect_as_dicts(result)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if data_dir == sample_dir:
        base_rate = np.mean(
            [is_low for (_, day), is_low in labels.items() if day < holdout_start]
        )
        assert compute_roc_auc(rows, "is_low") >= 0.8
        reported_error = predict_low_focus_days(
            load(spark, data_dir, "focus_events")
        ).quality["baseline_squared_error"]
        baseline_errors = [(row["is_low"] - base_rate) ** 2 for row in rows]
        assert reported_error == pytest.approx(np.mean(baseline_errors))
        assert compute_squared_error_ratio(rows, "is_low", base_rate) <= 0.85


def test_quiz_outcome_predictions(spark, data_dir, sample_dir):
    events = sort_and_deduplicate_events(read_input(data_dir, "activity_events"))
    holdout_start = get_last_week_start(events)
    quizzes = [
        e
        for e in events
        if e["event_type"] == "quiz_result" and e["user_id"] is not None
    ]
    result = QUERIES["predict_quiz_outcome"](spark, data_dir)
    assert collect_sorted_tuples(
        result, "seq", "user_id", "topic", "is_correct"
    ) == sorted(
        (quiz["seq"], quiz["user_id"], quiz["topic"], bool(quiz["is_correct"]))
        for quiz in quizzes
        if quiz["ts"].date() >= holdout_start
    )
    rows = collect_as_dicts(result)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if data_dir == sample_dir:
        base_rate = np.mean(
            [bool(q["is_correct"]) for q in quizzes if q["ts"].date() < holdout_start]
        )
        assert compute_roc_auc(rows, "is_correct") >= 0.65
        assert compute_squared_error_ratio(rows, "is_correct", base_rate) <= 0.95


def test_dropout_predictions(spark, data_dir, sample_dir):
    events = read_input(data_dir, "activity_events")
    holdout_start = get_last_week_start(events)
    expected = []
    for user, rows in group_rows(events, lambda event: event["user_id"]).items():
        days = {row["ts"].date() for row in rows}
        if user is not None and min(days) < holdout_start:
            expected.append(
                (
                    user,
                    sum(day < holdout_start for day in days),
                    max(days) < holdout_start,
                )
            )
    result = QUERIES["predict_dropout"](spark, data_dir)
    assert collect_sorted_tuples(result, "user_id", "active_days", "dropped") == sorted(
        expected
    )
    assert all(0 <= row["probability"] <= 1 for row in collect_as_dicts(result))
    if data_dir == sample_dir:
        assert compute_roc_auc(collect_as_dicts(result), "dropped") >= 0.75


def test_section_forecast(spark, data_dir, sample_dir):
    events = read_input(data_dir, "focus_events")
    holdout_start = get_last_week_start(events)
    daily_events = group_rows(
        events, lambda e: (e["department"], e["year"], e["section"], e["ts"].date())
    )
    outcomes = {
        k: [bool(e["correct"]) for e in day]
        for k, day in daily_events.items()
        if None not in k
    }
    sections = {key[:3] for key in outcomes if key[3] < holdout_start}
    base_rate = np.mean(
        [
            is_correct
            for key, day in outcomes.items()
            if key[3] < holdout_start
            for is_correct in day
        ]
    )
    rows = collect_sorted_tuples(QUERIES["forecast_section_focus"](spark, data_dir))
    holdout_days = [holdout_start + timedelta(offset) for offset in range(7)]
    assert [row[:4] for row in rows] == sorted(
        (*s, day) for s in sections for day in holdout_days
    )
    model_error = baseline_error = 0
    for *key, count, actual, forecast in rows:
        day = outcomes.get(tuple(key), [])
        assert (count, actual) == (len(day), sum(day) / len(day) if day else None)
        assert 0 <= forecast <= 1
        model_error += count * abs(forecast - (actual or 0))
        baseline_error += count * abs(base_rate - (actual or 0))
    if data_dir == sample_dir:
        assert model_error <= 0.9 * baseline_error


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            "forecast_section_focus",
            ["department", "year", "section", "day", "forecast"],
        ),
        ("predict_low_day", ["user_id", "day", "probability"]),
        ("predict_quiz_outcome", ["seq", "probability"]),
    ],
)
def test_predictions_have_no_label_leakage(spark, tiny_dir, tmp_path, query, columns):
    flipped = {}
    for name, label_col in (
        ("focus_events", "correct"),
        ("activity_events", "is_correct"),
    ):
        events = read_input(tiny_dir, name)
        last_day = max(event["ts"] for event in events).date()
        flipped[name] = [
            (
                {**event, label_col: not event[label_col]}
                if event["ts"].date() == last_day
                else event
            )
            for event in events
        ]
    before = collect_sorted_tuples(QUERIES[query](spark, tiny_dir), *columns)
    after = collect_sorted_tuples(
        QUERIES[query](spark, write_inputs(tmp_path, **flipped)), *columns
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-6
    )


def test_segments(spark, sample_dir):
    rows = collect_as_dicts(QUERIES["student_segments"](spark, sample_dir))
    answers_by_user = group_rows(
        read_input(sample_dir, "focus_events"), lambda event: event["user_id"]
    )
    eligible_users = [
        user
        for user, answers in answers_by_user.items()
        if user is not None and len(answers) >= 10
    ]
    assert sorted(row["user_id"] for row in rows) == sorted(eligible_users)
    for row in rows:
        answers = answers_by_user[row["user_id"]]
        times = np.clip([event["time_spent"] or 0 for event in answers], 0, 120)
        assert row["accuracy"] == pytest.approx(
            np.mean([bool(e["correct"]) for e in answers])
        )
        assert row["engagement"] == pytest.approx(times.mean() / 120)
        assert row["active_days"] == len({event["ts"].date() for event in answers})

    features = np.array(
        [(row["accuracy"], row["engagement"], row["active_days"]) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = np.array([row["segment"] for row in rows])
    assert set(segment_ids) == set(range(5))
    centroids = np.array([features[segment_ids == i].mean(axis=0) for i in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("kinds", [1, 2])
def test_segments_with_few_distinct_feature_vectors(spark, kinds):
    rows = [
        make_answer(seq, 0, f"IT_1_A_{seq % 6}", None, seq % kinds == 0)
        for seq in range(60)
    ]
    segments = student_segments(make_dataframe(spark, "focus_events", rows))
    assert len(set(collect_sorted_tuples(segments, "segment"))) == kinds


@pytest.mark.usefixtures("slicing")
def test_suggestions(spark, data_dir, sample_dir):
    events = read_input(data_dir, "activity_events")
    holdout_start = get_last_week_start(events)
    train_pairs = {
        (e["user_id"], e["topic"])
        for e in filter_events_with_user_and_topic(events)
        if e["ts"].date() < holdout_start
    }
    holdout_pairs = {
        (e["user_id"], e["topic"]) for e in filter_events_with_user_and_topic(events)
    } - train_pairs
    users_per_topic = Counter(topic for _, topic in train_pairs)
    popular_topics = sorted(
        users_per_topic, key=lambda topic: (-users_per_topic[topic], topic)
    )
    result = QUERIES["suggest_topics"](spark, data_dir).orderBy("rank")
    suggestions = group_rows(collect_as_dicts(result), lambda row: row["user_id"])
    hits = baseline_hits = 0
    for user in {user for user, _ in train_pairs}:
        unseen_topics, user_suggestions = [
            t for t in popular_topics if (user, t) not in train_pairs
        ], suggestions.pop(user, [])
        assert [row["rank"] for row in user_suggestions] == [1, 2, 3][
            : len(unseen_topics)
        ]
        assert len(
            {row["topic"] for row in user_suggestions} & set(unseen_topics)
        ) == len(user_suggestions)
        hits += any((user, row["topic"]) in holdout_pairs for row in user_suggestions)
        baseline_hits += any(
            (user, topic) in holdout_pairs for topic in unseen_topics[:3]
        )
    assert not suggestions
    if data_dir == sample_dir:
        assert hits >= 1.3 * baseline_hits
