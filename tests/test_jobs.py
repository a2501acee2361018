"""Tests for batch jobs under reruns, partial input and interruptions."""

from datetime import date

import pytest
from classpulse.jobs.backfill import backfill_focus, backfill_learning
from classpulse.jobs.intake import publish_activity
from classpulse.jobs.late_merge import StudentResults, find_late_answers
from classpulse.jobs.retention import Retention
from classpulse.jobs.routing import route_results, split_messages
from classpulse.jobs.upkeep import compact_insights, refresh_dashboard_snapshot
from classpulse.operators import messages
from classpulse.schemas import INSIGHT
from classpulse.sources.datasets import load
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import Table
from classpulse.sources.topics import FolderTopic
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import timestamp_at, make_dataframe, collect_sorted_tuples


def test_retention_counts_every_row_once(spark, tmp_path, awkward_dir, monkeypatch):
    def simulate_failure(*_):
        raise OSError("interruption staged by the test")

    insights = load(spark, awkward_dir, "insights")
    retention = Retention(spark, str(tmp_path / "kept"), str(tmp_path / "totals"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(retention.kept, "replace", simulate_failure)
        retention.apply(insights)
    retention.apply(insights)
    retention.apply(retention.kept.read())
    assert_tables_equal(
        retention.report(), run_reference_sql(awkward_dir, "insight_retention_job")
    )
    retained = retention.kept.read().select(*INSIGHT)
    assert (
        retained.exceptAll(insights).count() == 0
        and retained.count() < insights.count()
    )


def test_late_merge_is_atomic_and_idempotent(spark, tmp_path, awkward_dir, monkeypatch):
    def simulate_failure(*_):
        raise OSError("interruption staged by the test")

    events = load(spark, awkward_dir, "focus_events")
    late_events = find_late_answers(events)
    results = StudentResults(spark, str(tmp_path / "students"))
    results.load(events.join(late_events, "seq", "anti"))
    before_merge = results.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AtomicFolder, "rename", simulate_failure)
        results.merge_late(late_events, events)
    assert_tables_equal(results.read(), before_merge)

    assert results.merge_late(late_events, events).count() > 0
    assert results.merge_late(late_events, events).count() == 0
    assert_tables_equal(
        results.read(),
        run_reference_sql(awkward_dir, "student_trend").drop_columns("window_end"),
    )


def test_compaction_preserves_row_values_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    source = load(spark, awkward_dir, "insights")
    compacted = compact_insights(source, str(tmp_path / "once")).read()
    recompacted = compact_insights(compacted, str(tmp_path / "twice")).read()
    assert compacted.select(*INSIGHT).exceptAll(source).count() == 0
    assert collect_sorted_tuples(compacted, "sum(copies) AS total") == [
        (source.count(),)
    ]
    assert recompacted.count() == compacted.count() < source.count()


def test_dashboard_views_share_snapshot_timestamp(spark, tmp_path, awkward_dir):
    insights, departments = (
        load(spark, awkward_dir, name) for name in ("insights", "departments")
    )
    snapshots = refresh_dashboard_snapshot(
        insights, departments, str(tmp_path), as_of=timestamp_at(60)
    )
    assert set(collect_sorted_tuples(snapshots.read("front_page"), "as_of")) == {(60,)}
    for view in ("section_heatmaps", "mentor_alert_histories"):
        assert collect_sorted_tuples(
            snapshots.read(view), "max(created_at) AS newest"
        ) == [(60,)]

    refresh_dashboard_snapshot(insights, departments, str(tmp_path))
    assert_tables_equal(
        snapshots.read("front_page"),
        run_reference_sql(awkward_dir, "dashboard_refresh_job"),
    )
    rosters = snapshots.read("section_rosters")
    assert_tables_equal(
        rosters.drop("status_label"), run_reference_sql(awkward_dir, "section_roster")
    )
    assert ("LOW_FOCUS", "LOW FOCUS") in collect_sorted_tuples(
        rosters, "status", "status_label"
    )


def test_intake_processes_each_request_exactly_once(spark, tmp_path, awkward):
    requests = awkward["activity_requests"]
    topic = FolderTopic(str(tmp_path / "activity"))
    quarantine_path = str(tmp_path / "quarantine")
    for batch in (requests[:200], requests, requests):
        publish_activity(
            make_dataframe(spark, "activity_requests", batch), topic, quarantine_path
        )
    rejected = Table(spark, quarantine_path).read()
    processed_ids = topic.read(spark).select("seq").union(rejected.select("request_id"))
    assert collect_sorted_tuples(processed_ids) == sorted(
        (request["request_id"],) for request in requests
    )
    bodies = {(request["request_id"], request["body"]) for request in requests}
    assert set(collect_sorted_tuples(rejected, "request_id", "body")) <= bodies


def test_every_message_is_accepted_or_quarantined_unchanged(
    spark, tmp_path, awkward_dir
):
    raw = load(spark, awkward_dir, "activity_messages")
    result = split_messages(
        {"activity": messages.validate_activity(raw)}, str(tmp_path)
    )
    assert_tables_equal(result.select(raw.columns), raw)
    assert list(tmp_path.glob("*/verdict=accepted/source=activity"))
    assert list(
        tmp_path.glob("*/verdict=quarantined/source=activity/reason=missing_user_id")
    )


def test_each_route_has_only_its_own_fields(spark, tmp_path, awkward_dir):
    tables = route_results(load(spark, awkward_dir, "result_messages"), str(tmp_path))
    assert tables["departments"].columns == ["seq", "ts", "department", "focus_index"]
    assert tables["alerts"].columns == [
        "seq",
        "ts",
        "mentor_id",
        "severity",
        "message",
        "section",
    ]
