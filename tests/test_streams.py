"""Tests for streaming jobs covering micro-batch boundaries, restarts, crashes and late data."""

import json
import re
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from classpulse import FocusRules
from classpulse.operators import focus, learning, messages
from classpulse.operators.frames import EPOCH, get_max_timestamp
from classpulse.operators.results import to_insights, decode, encode
from classpulse.plans.catalog import QUERIES
from classpulse.schemas import STORED_INSIGHT
from classpulse.sources.datasets import Dataset, get_dataset, load
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import AutoCompactingTable, Table
from classpulse.sources.topics import FolderTopic, JsonLinesTopic
from classpulse.streaming import views
from classpulse.streaming.alerts import alert_cooldown_job, alert_students_job
from classpulse.streaming.focus import cutover_job, focus_job, student_trend_job
from classpulse.streaming.intake import intake_job
from classpulse.streaming.job import StreamJob, StreamSettings, run_until, window_job
from classpulse.streaming.learning import learning_job
from classpulse.streaming.replay import count_in_arrival_order
from tests.by_hand import group_rows, expected_sent_alerts
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import (
    START,
    make_action,
    make_answer,
    to_message,
    timestamp_at,
    collect_as_dicts,
    make_dataframe,
    read_input,
    collect_sorted_tuples,
    write_inputs,
)


def in_time(rows, column="ts"):
    """Split rows into three batches by event time, with mid-window boundaries and no late data."""
    batches = group_rows(
        rows,
        lambda row: (row[column] > timestamp_at(62))
        + (row[column] > timestamp_at(602)),
    )
    return [batches[index] for index in range(3)]


def in_no_order(rows):
    return [rows[offset::3] for offset in range(3)]


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Run a job on three input batches, restarting it from its checkpoint for every run.

    During the second batch, a crash is injected after each completed write until no writes
    remain. Tables auto-compact as soon as they have two folders.
    """
    monkeypatch.setattr(AutoCompactingTable, "max_writes", 2)
    original_rename = AtomicFolder.rename

    def rename_and_crash(folder, name, new_name):
        original_rename(folder, name, new_name)
        raise RuntimeError("crash staged by the test")

    def run(build_job, dataset_name, batches, lateness):
        settings = StreamSettings(str(tmp_path / "checkpoint"), lateness)
        source = get_dataset(str(tmp_path), dataset_name)
        first_batch, second_batch, third_batch = batches

        write_inputs(tmp_path, **{dataset_name: first_batch})
        build_job(source, settings).catch_up()

        write_inputs(tmp_path, **{dataset_name: second_batch})
        with monkeypatch.context() as patch:
            patch.setattr(AtomicFolder, "rename", rename_and_crash)
            for crash_count in count():
                try:
                    build_job(source, settings).catch_up()
                    break
                except StreamingQueryException as error:
                    assert "crash staged by the test" in str(error) and crash_count < 10
        assert crash_count > 0 or lateness is None

        write_inputs(tmp_path, **{dataset_name: third_batch})
        build_job(source, settings).finish()

    return run


@pytest.fixture
def appended(spark, tmp_path, feed):
    """Run a job through `feed` and return the contents of the table it appends to."""

    def run(build_job, dataset_name, batches, lateness):
        output_path = str(tmp_path / "output")
        feed(
            lambda source, s: build_job(spark, source, output_path, s),
            dataset_name,
            batches,
            lateness,
        )
        return Table(spark, output_path).read()

    return run


def test_focus_job_matches_batch_results(spark, tmp_path, feed, awkward, awkward_dir):
    sink = JsonLinesTopic(str(tmp_path / "out"))
    quarantine_path = str(tmp_path / "quarantine")
    batches = in_time(awkward["focus_messages"])
    feed(
        lambda src, s: focus_job(spark, src, sink, quarantine_path, s),
        "focus_messages",
        batches,
        5,
    )

    raw_df = load(spark, awkward_dir, "focus_messages")
    expected_df = encode(
        to_insights(focus.compute_focus_insights(messages.parse_focus_events(raw_df)))
    )
    assert_tables_equal(sink.read(spark).select("value"), expected_df.select("value"))
    assert_tables_equal(
        Table(spark, quarantine_path).read(),
        messages.filter_rejected(messages.validate_messages(raw_df)),
    )


def test_non_idempotent_sink_receives_only_correct_results(spark, tmp_path, feed):
    class RecordingSink:
        def publish(self, results_df, delivery_id):
            published.update(
                collect_sorted_tuples(
                    decode(results_df).filter("type = 'STUDENT'"),
                    "window_start",
                    "trend",
                )
            )

    def build_job(source, settings):
        return focus_job(
            spark, source, RecordingSink(), str(tmp_path / "quarantine"), settings
        )

    published = set()
    rows = [
        to_message(make_answer(n, 20 * n, "IT_1_A_1", 9, n % 2 == 0)) for n in range(4)
    ]
    feed(build_job, "focus_messages", [rows[:2], rows[2:3], rows[3:]], 5)
    assert published == {
        (0, "STABLE"),
        (20, "DECLINING"),
        (40, "IMPROVING"),
        (60, "DECLINING"),
    }


def test_learning_job_matches_reference(spark, tmp_path, feed, awkward, awkward_dir):
    sink = FolderTopic(str(tmp_path / "out"))
    quarantine_path = str(tmp_path / "quarantine")
    dataset_name = "activity_messages"
    batches = in_time(awkward[dataset_name])
    feed(
        lambda src, s: learning_job(spark, src, sink, quarantine_path, s),
        dataset_name,
        batches,
        5,
    )

    expected = run_reference_sql(awkward_dir, "learning_job_stream")
    assert_tables_equal(
        decode(sink.read(spark)).select(expected.column_names), expected
    )
    validated_df = messages.validate_activity(load(spark, awkward_dir, dataset_name))
    assert_tables_equal(
        Table(spark, quarantine_path).read(), messages.filter_rejected(validated_df)
    )


def test_learning_job_parses_input_once(spark, tmp_path, tiny_dir, capsys):
    source = get_dataset(tiny_dir, "activity_messages")
    sink = FolderTopic(str(tmp_path / "out"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), None, trigger_seconds=0)
    with learning_job(
        spark, source, sink, str(tmp_path / "bad"), settings
    ).live() as queries:
        for query in queries.values():
            query.processAllAvailable()
        queries["results"].explain()
    assert capsys.readouterr().out.count("columnNameOfCorruptRecord") == 1


@pytest.mark.parametrize(("split", "lateness"), [(in_time, 5), (in_no_order, None)])
def test_risk_changes_match_reference(appended, awkward, awkward_dir, split, lateness):
    build_job = partial(student_trend_job, changes_only=True)
    changes_df = appended(
        build_job, "focus_events", split(awkward["focus_events"]), lateness
    )
    assert_tables_equal(changes_df, run_reference_sql(awkward_dir, "stream_at_risk"))


def test_deduplicates_answers_redelivered_after_restart(appended, awkward, awkward_dir):
    answers = awkward["focus_events"]
    build_job = partial(window_job, operator=focus.deduplicated_department_windows)
    windows_df = appended(
        build_job, "focus_events", [answers[:400], answers[300:], answers], None
    )
    assert_tables_equal(
        windows_df.drop("window_end"),
        run_reference_sql(awkward_dir, "stream_deduplicated_focus"),
    )


def test_deduplication_does_not_buffer_batch_in_task_memory(spark, tmp_path, capsys):
    answers = [make_answer(seq, seq / 10, "IT_1_A_1", 9, seq < 29) for seq in range(50)]
    source = get_dataset(
        write_inputs(tmp_path, focus_events=answers * 2), "focus_events"
    )
    output_path = f"{tmp_path}/out"
    settings = StreamSettings(f"{tmp_path}/c", None, trigger_seconds=0)
    job = window_job(
        spark, source, output_path, settings, focus.deduplicated_department_windows
    )
    with job.live() as queries:
        queries["windows"].processAllAvailable()
        queries["windows"].explain()
    buffering_operators = re.findall(
        r"(?:Aggregate\(keys?=|Sort )\[.*?\]", capsys.readouterr().out
    )
    assert buffering_operators
    assert [operator for operator in buffering_operators if "seq#" in operator] == []
    job.finish()
    assert collect_sorted_tuples(Table(spark, output_path).read()) == [
        ("IT", 0, 10, 50, 57)
    ]


def test_deduplicates_answers_while_window_is_open(appended):
    first, out_of_order, too_late, second, third = (
        make_answer(seq, offset_seconds, "IT_1_A_1", 9, seq == 0)
        for seq, offset_seconds in enumerate([1, 2, 3, 14, 30])
    )
    batches = [[first, second], [first, out_of_order, third], [first, too_late, third]]
    build_job = partial(window_job, operator=focus.deduplicated_department_windows)
    windows_df = appended(build_job, "focus_events", batches, 5)
    assert collect_sorted_tuples(windows_df) == [
        ("IT", 0, 10, 2, 50),
        ("IT", 10, 20, 1, 0),
        ("IT", 30, 40, 1, 0),
    ]


@pytest.mark.parametrize(("split", "lateness"), [(in_time, 5), (in_no_order, None)])
def test_inactivity_alerts_match_reference(
    spark, appended, awkward, awkward_dir, split, lateness
):
    max_ts = get_max_timestamp(load(spark, awkward_dir, "activity_events"), "ts")
    build_job = partial(
        window_job, operator=learning.silences, where=F.col("alert_at") < max_ts
    )
    alerts_df = appended(
        build_job, "activity_events", split(awkward["activity_events"]), lateness
    )
    assert_tables_equal(
        alerts_df, run_reference_sql(awkward_dir, "stream_silent_learners")
    )


def test_inactivity_alert_is_emitted_without_learners_next_event(spark, tmp_path):
    events = [
        make_action(1, 0, "gone"),
        make_action(2, 100, "here"),
        make_action(3, 126, None),
    ]
    source = get_dataset(
        write_inputs(tmp_path, activity_events=events), "activity_events"
    )
    output_path = str(tmp_path / "output")
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    window_job(spark, source, output_path, settings, learning.silences).catch_up()
    assert collect_sorted_tuples(Table(spark, output_path).read()) == [("gone", 0, 120)]


def test_alert_cooldown_matches_reference(appended, awkward):
    outbox_df = appended(
        alert_cooldown_job, "insights", in_time(awkward["insights"], "created_at"), 5
    )
    assert collect_sorted_tuples(
        outbox_df, "insight_id", "held_before"
    ) == expected_sent_alerts(awkward["insights"])


def test_alert_cooldown_matches_reference_on_sample_data(spark, sample_dir):
    outbox_df = QUERIES["stream_alert_cooldown"](spark, sample_dir)
    expected = expected_sent_alerts(read_input(sample_dir, "insights"))
    assert collect_sorted_tuples(outbox_df, "insight_id", "held_before") == expected


def test_alert_students_job_matches_reference(appended, awkward, awkward_dir):
    batches = in_time(awkward["insights"], "created_at")
    matches_df = appended(alert_students_job, "insights", batches, 5)
    assert_tables_equal(
        matches_df, run_reference_sql(awkward_dir, "stream_alert_students")
    )


@pytest.mark.parametrize(
    ("kind", "name", "query"),
    [
        (views.LiveKpis, "insights", "stream_global_kpis"),
        (views.DepartmentLeaders, "focus_events", "stream_department_leaders"),
        (views.LiveRecommendations, "activity_events", "stream_recommendations"),
    ],
)
def test_views_handle_out_of_order_rows(
    spark, tmp_path, feed, awkward, awkward_dir, kind, name, query
):
    view_path = str(tmp_path / "view")
    feed(
        lambda *args: kind(spark, view_path).job(*args),
        name,
        in_no_order(awkward[name]),
        5,
    )
    assert_tables_equal(
        kind(spark, view_path).read(), run_reference_sql(awkward_dir, query)
    )


def test_late_result_does_not_overwrite_newer_result(
    spark, tmp_path, feed, awkward, awkward_dir
):
    live_views = views.LiveViews(spark, str(tmp_path / "view"))
    feed(live_views.job, "result_messages", in_no_order(awkward["result_messages"]), 5)
    expected = run_reference_sql(awkward_dir, "live_views_job").select(
        ["seq", "type", "entity_id"]
    )
    assert_tables_equal(
        live_views.read().selectExpr("insight_id AS seq", "type", "entity_id"), expected
    )


def test_reused_micro_batch_is_computed_once(spark, tmp_path, tiny_dir):
    job = StreamJob(spark, StreamSettings(str(tmp_path)))
    events_df = job.watermarked(job.read(get_dataset(tiny_dir, "activity_events")))
    udf_calls = spark.sparkContext.accumulator(0)
    collected_counts = []
    counting_udf = F.udf(lambda _: udf_calls.add(1), "int")
    counts_df = learning.aggregate_learner_windows(events_df).withColumn(
        "probe", counting_udf("events")
    )
    job.each_batch(
        "twice",
        counts_df,
        lambda rows, _: collected_counts.append(len(rows.union(rows).collect())),
    )
    job.finish()
    assert sum(collected_counts) == 2 * udf_calls.value > 0


def test_finish_processes_pending_files_before_closing_windows(spark, tmp_path):
    for seq in range(4):
        write_inputs(tmp_path, activity_events=[make_action(seq, -seq, "u1")])
    dataset = get_dataset(str(tmp_path), "activity_events")
    source = Dataset(dataset.path, dataset.columns, batch_limit=1)
    output_path = str(tmp_path / "output")
    settings = StreamSettings(str(tmp_path / "checkpoint"), lateness_seconds=None)
    count_activity = partial(learning.activity_counts, length=300)
    window_job(spark, source, output_path, settings, count_activity).finish()
    assert collect_sorted_tuples(Table(spark, output_path).read()) == [
        ("u1", -300, 0, 3),
        ("u1", 0, 300, 1),
    ]


def test_strict_watermark_drops_and_reports_late_rows(spark, tmp_path):
    events = [
        make_action(seq, offset_seconds, "u1")
        for seq, offset_seconds in enumerate([0, 304, 299, 305, 298, 306])
    ]
    output_path = str(tmp_path / "output")
    report_path = str(tmp_path / "report")
    count_in_arrival_order(
        make_dataframe(spark, "activity_events", events),
        output_path,
        report_path,
        deliveries=3,
    )
    assert collect_sorted_tuples(Table(spark, output_path).read()) == [
        ("u1", 0, 300, 2),
        ("u1", 300, 600, 3),
    ]
    report_rows = collect_as_dicts(Table(spark, report_path).read())
    assert report_rows == [{"received": 6, "counted": 5, "dropped_as_late": 1}]


def test_strict_watermark_counts_all_on_time_rows(spark, sample_dir):
    events = sorted(
        read_input(sample_dir, "activity_events"), key=lambda event: event["seq"]
    )
    max_event_time = 0
    for event in events:
        event_time = (event["ts"] - START).total_seconds()
        event["start"] = event_time // 300 * 300
        event["punctual"], max_event_time = max_event_time < event["start"] + 305, max(
            max_event_time, event_time
        )
    rows = collect_sorted_tuples(QUERIES["stream_watermark"](spark, sample_dir))
    window_counts = {
        (user, window_start): event_count for user, window_start, _, event_count in rows
    }
    assert len(window_counts) == len(rows)
    for key, group in group_rows(
        events, lambda event: (event["user_id"], event["start"])
    ).items():
        if key[0] is not None:
            assert (
                sum(event["punctual"] for event in group)
                <= window_counts.pop(key, 0)
                <= len(group)
            )
    assert not window_counts


def test_wall_clock_closes_window_while_source_is_idle(spark, tmp_path):
    source = FolderTopic(str(tmp_path / "in"))
    sink = JsonLinesTopic(str(tmp_path / "out"))
    event_time = datetime.fromtimestamp(int(time.time()) + 3, UTC)
    message = to_message(make_answer(1, 0, "IT_1_A_1", 60, False, ts=event_time))
    source.publish(make_dataframe(spark, "focus_messages", [message]))
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), 1, wall_clock=True, trigger_seconds=0.5
    )
    job = focus_job(
        spark, source, sink, str(tmp_path / "quarantine"), settings, FocusRules(1)
    )
    run_until(event_time + timedelta(seconds=1), job)

    window_bounds = {
        "window_start": f"{event_time:%Y-%m-%dT%H:%M:%S}.000Z",
        "window_end": f"{event_time + timedelta(seconds=1):%Y-%m-%dT%H:%M:%S}.000Z",
    }
    published = [
        json.loads(value)
        for (value,) in collect_sorted_tuples(sink.read(spark), "value")
    ]
    assert published == [
        {
            "type": "DEPARTMENT_ANALYTICS",
            **window_bounds,
            "department": "IT",
            "focus_index": 0,
        },
        {
            "type": "MENTOR_ALERT",
            **window_bounds,
            "mentor_id": "mentor_IT_1_A",
            "severity": "CRITICAL",
            "message": "Section IT-1-A focus index is 0% with STABLE trend.",
            "section": "IT-1-A",
        },
        {
            "type": "SECTION_ANALYTICS",
            **window_bounds,
            "section_id": "IT-1-A",
            "department": "IT",
            "mentor_id": "mentor_IT_1_A",
            "focus_index": 0,
            "distribution": {"high": 0, "medium": 0, "low": 1},
            "trend": "STABLE",
            "reasons": ["Low Focus Index"],
        },
        {
            "type": "STUDENT",
            **window_bounds,
            "user_id": "IT_1_A_1",
            "accuracy": 0,
            "focus_score": 20,
            "status": "LOW_FOCUS",
            "trend": "STABLE",
        },
    ]


def test_wall_clock_job_resumes_and_drops_late_rows(spark, tmp_path):
    output_path = str(tmp_path / "output")
    count_activity = partial(learning.activity_counts, length=300)
    settings = StreamSettings(str(tmp_path / "checkpoint"), wall_clock=True)
    for user in ("punctual", "late"):
        data_dir = write_inputs(tmp_path, activity_events=[make_action(1, 0, user)])
        job = window_job(
            spark,
            get_dataset(data_dir, "activity_events"),
            output_path,
            settings,
            count_activity,
        )
        job.catch_up()
    assert collect_sorted_tuples(Table(spark, output_path).read()) == [
        ("punctual", 0, 300, 1)
    ]
    assert collect_sorted_tuples(job.late_rows(), "query", "dropped") == [
        ("windows", 1)
    ]


def test_wall_clock_job_rejects_rate_limited_source(spark, tmp_path):
    source = FolderTopic(str(tmp_path / "in"), batch_limit=1)
    sink = FolderTopic(str(tmp_path))
    settings = StreamSettings(str(tmp_path / "checkpoint"), wall_clock=True)
    with pytest.raises(ValueError, match="batch limit"):
        focus_job(spark, source, sink, str(tmp_path / "quarantine"), settings)


def test_processes_rows_at_and_before_epoch(spark, tmp_path):
    timestamps = [
        EPOCH + timedelta(seconds=offset_seconds)
        for offset_seconds in (-(10**9), -18, -1, 0, 40)
    ]
    rows = [
        make_answer(seq, 0, "IT_1_A_1", 9, seq % 2 == 0, ts=ts)
        for seq, ts in enumerate(timestamps)
    ]
    source = get_dataset(write_inputs(tmp_path, focus_events=rows), "focus_events")
    output_path = str(tmp_path / "output")
    settings = StreamSettings(str(tmp_path / "checkpoint"), None)
    student_trend_job(spark, source, output_path, settings, FocusRules(17)).finish()
    actual_df = Table(spark, output_path).read()
    expected_df = focus.compute_student_trends(source.read(spark), FocusRules(17))
    assert_tables_equal(actual_df, expected_df.select(actual_df.columns))


def test_finished_job_rejects_new_input(spark, tmp_path):
    def append_event_and_finish_job():
        data_dir = write_inputs(tmp_path, activity_events=[make_action(1, 0, "u1")])
        source = get_dataset(data_dir, "activity_events")
        settings = StreamSettings(f"{tmp_path}/c")
        window_job(
            spark, source, f"{tmp_path}/output", settings, learning.summaries
        ).finish()

    append_event_and_finish_job()
    with pytest.raises(StreamingQueryException, match="can't take new input"):
        append_event_and_finish_job()


def test_live_intake_matches_batch_results(spark, tmp_path, feed, awkward, awkward_dir):
    sink = JsonLinesTopic(str(tmp_path / "out"))
    quarantine_path = str(tmp_path / "quarantine")
    dataset_name = "activity_requests"
    batches = in_no_order(awkward[dataset_name])
    feed(
        lambda source, s: intake_job(spark, source, sink, quarantine_path, s),
        dataset_name,
        batches,
        5,
    )

    enriched_df = messages.enrich_requests(load(spark, awkward_dir, dataset_name))
    valid_df = enriched_df.filter("value IS NOT NULL").select(
        "request_id", "received_at", "value"
    )
    parse = messages.parse_activity_events
    assert_tables_equal(
        parse(sink.read(spark)), parse(valid_df.toDF("seq", "ts", "value"))
    )
    assert_tables_equal(
        Table(spark, quarantine_path).read(),
        enriched_df.filter("value IS NULL").drop("value"),
    )
    live_df = QUERIES["live_intake_job"](spark, awkward_dir)
    assert_tables_equal(
        live_df.drop("ts"), QUERIES["activity_intake_job"](spark, awkward_dir)
    )


def test_live_front_page_is_independent_of_batch_boundaries(
    spark, tmp_path, awkward, awkward_dir
):
    departments_df = load(spark, awkward_dir, "departments")
    settings = StreamSettings(f"{tmp_path}/c")
    for batch in in_no_order(awkward["result_messages"]):
        source = get_dataset(
            write_inputs(tmp_path, result_messages=batch), "result_messages"
        )
        page = views.LiveFrontPage(spark, str(tmp_path / "page"), departments_df)
        job = page.job(source, settings)
        job.catch_up()
    page.update(source.read(spark), job.batch("view", 2))
    assert_tables_equal(
        page.read(), run_reference_sql(awkward_dir, "live_front_page_job")
    )
