"""Tests for physical plans: predicate pushdown, column pruning, shuffles and costly operators."""

import re

import pytest

from classpulse.jobs.backfill import backfill_focus
from classpulse.jobs.late_merge import recompute_late_windows
from classpulse.jobs.upkeep import refresh_dashboard_snapshot
from classpulse.operators import dashboard, lookups
from classpulse.operators.focus import compute_focus_insights
from classpulse.operators.insights import scan
from classpulse.plans import focus, insights, learning
from classpulse.plans.catalog import QUERIES
from classpulse.session import default_settings
from classpulse.sources.datasets import load
from classpulse.streaming.views import LiveKpis
from tests.rows import timestamp_at

_REPORT_MODULES = {module.__name__ for module in (focus, insights, learning)}
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ in _REPORT_MODULES
]


@pytest.fixture
def plan(spark, capsys):
    """Yield a function returning the physical plan, with auto-broadcast off to mimic large tables."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with default_settings(spark, settings):
        yield explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_sorts(
    spark, tiny_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, tiny_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("student_focus", 1),
        ("student_trend", 2),
        ("department_focus", 1),
        ("learning_summary", 1),
        ("low_engagement_alerts", 1),
        ("latest_students", 1),
        ("risk_episodes", 1),
        ("topic_mastery", 1),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, plan, name, shuffles):
    assert plan(QUERIES[name](spark, tiny_dir)).count("Exchange") == shuffles


def test_scan_prunes_unused_columns(spark, tiny_dir, plan):
    plan_text = plan(QUERIES["department_focus"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<ts:timestamp,department:string,correct:boolean>"
        in plan_text
    )


def test_mentor_alert_history_pushes_down_filters_and_limits_before_shuffle(
    spark, tiny_dir, plan
):
    history = dashboard.mentor_alert_history(load(spark, tiny_dir, "insights"))
    plan_text = plan(history.where("mentor_id = 'm1'"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan_text)
    assert re.search(
        r"PushedFilters.*EqualTo\(type,MENTOR_ALERT\).*EqualTo\(mentor_id,m1\)",
        plan_text,
    )


@pytest.mark.parametrize("route", lookups.ROUTES)
def test_lookup_pushes_down_id_filter(spark, tiny_dir, plan, route):
    plan_text = plan(
        lookups.look_up(load(spark, tiny_dir, "insights"), route, "wanted")
    )
    assert re.search(
        r"PushedFilters.*(EqualTo|StringStartsWith)\(\w+,wanted\)", plan_text
    )


def test_late_merge_pushes_down_time_range_filter(spark, tiny_dir, plan):
    archive = load(spark, tiny_dir, "focus_events")
    plan_text = plan(recompute_late_windows(archive.where("correct"), archive))
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan_text
    )
