"""Tests that order-dependent operations stay exact when a hot key is split across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from classpulse.operators import cooldown
from classpulse.operators.frames import empty_frame
from classpulse.operators.sequences import SkewAwareWindow, find_hot_keys
from classpulse.operators.smoothing import with_moving_average
from classpulse.plans.catalog import QUERIES
from tests.by_hand import group_rows, expected_sent_alerts
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import (
    DAY_SECONDS,
    collect_as_dicts,
    make_dataframe,
    make_insight,
    collect_sorted_tuples,
)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows share one key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    amount_expr = "IF(id % 7 < 2, NULL, hash(id) % 100) AS amount"
    return spark.range(num_rows).selectExpr("id", key_expr, amount_expr)


def test_only_keys_that_would_overload_a_task_are_hot(spark):
    assert collect_sorted_tuples(
        find_hot_keys(create_skewed_df(spark, 300_000), ["key"])
    ) == [(None,), ("hot",)]
    assert find_hot_keys(create_skewed_df(spark, 3_000), ["key"]) is None
    assert (
        find_hot_keys(spark.range(300_000).selectExpr("id % 10 AS key"), ["key"])
        is None
    )


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_keys_are_split_across_slices_and_partitions(spark, keys):
    window = SkewAwareWindow(create_skewed_df(spark, 6_000), keys, ["id"])
    slice_sizes = Counter(collect_sorted_tuples(window.rows, *window.slices))
    assert slice_sizes.total() == 6_000
    assert max(slice_sizes.values()) < 1_900
    partition_sizes = window.rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1_900


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_running_aggregates_match_native_window(spark, keys, how):
    df = create_skewed_df(spark, 900)
    order_by = [F.desc_nulls_last("amount"), "id"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("folded", F.expr(f"{how}(amount)").over(preceding_window))
    actual = SkewAwareWindow(df, keys, order_by).fold_earlier(
        how, folded=F.col("amount")
    )
    assert_tables_equal(
        actual, expected.fillna({"folded": 0}) if how == "sum" else expected
    )


@pytest.mark.usefixtures("slicing")
def test_duplicates_are_merged_and_counted(spark):
    df = (
        spark.range(900)
        .selectExpr("greatest(id, 600) AS id")
        .selectExpr("id", "id % 9 AS key")
    )
    deduplicated = SkewAwareWindow(df, ["key"], ["id"], merge_copies=True).rows
    assert collect_sorted_tuples(deduplicated, "id", "copies") == [
        (600, 601),
        *((n, 1) for n in range(601, 900)),
    ]


def compute_moving_averages(values, alpha):
    averages = values[:1]
    for value in values[1:]:
        averages.append(alpha * value + (1 - alpha) * averages[-1])
    return averages


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.95])
def test_moving_average_stays_exact_over_a_long_history(spark, weight):
    df = spark.range(30_000).selectExpr(
        "id", "'one' AS key", "20 + pmod(hash(id), 81) AS score"
    )
    smoothed = with_moving_average(df, ["key"], "id", weight, average="score")
    _, scores, averages = map(
        list, zip(*collect_sorted_tuples(smoothed, "id", "score", "average"))
    )
    assert averages == pytest.approx(compute_moving_averages(scores, weight), rel=1e-12)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_smoothed_focus_matches_per_student_moving_average(spark, request, data):
    data_dir = request.getfixturevalue(data)
    smoothed = QUERIES["smoothed_student_focus"](spark, data_dir)
    scores = smoothed.drop("smoothed")
    assert_tables_equal(
        scores, run_reference_sql(data_dir, "student_focus").select(scores.columns)
    )
    for rows in group_rows(
        collect_as_dicts(smoothed.orderBy("window_start")), lambda r: r["user_id"]
    ).values():
        expected = compute_moving_averages([row["focus_score"] for row in rows], 0.2)
        assert [row["smoothed"] for row in rows] == pytest.approx(expected, rel=1e-12)
        assert all(20 <= row["smoothed"] <= 100 for row in rows)


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize("wait", [300, 2 * DAY_SECONDS])
def test_cooldown_state_persists_across_days_and_batches(spark, wait):
    rng = random.Random(3)
    alerts = [
        make_insight(
            i,
            rng.choice([0, 1, 2, 3, 6]) * DAY_SECONDS + 20 * rng.randint(-45, 45),
            "MENTOR_ALERT",
            mentor_id=rng.choice(["busy"] * 12 + ["calm", "quiet"]),
            section=rng.choice(["A", "A", "A", None]),
            severity=rng.choice(["WARNING"] * 10 + ["CRITICAL", None]),
        )
        for i in range(1500)
    ]
    sorted_alerts = sorted(
        alerts, key=lambda row: (row["created_at"], row["insight_id"])
    )
    state = empty_frame(spark, cooldown.LAST_SENT_SCHEMA)
    sent = []
    for batch in (sorted_alerts[:700], sorted_alerts[700:705], sorted_alerts[705:]):
        numbered_alerts = cooldown.number_alerts(
            make_dataframe(spark, "insights", batch)
        )
        decisions = cooldown.with_suppressed_count(numbered_alerts, state, wait)
        sent += collect_sorted_tuples(
            decisions.filter("held_before IS NOT NULL"), "insight_id", "held_before"
        )
        state = spark.createDataFrame(
            cooldown.update_last_sent(decisions, state).toArrow()
        )
    assert sorted(sent) == expected_sent_alerts(alerts, wait)
