"""Test the CLI end to end, from raw input to dashboard views."""

import json
import shlex

import pytest
from classpulse.cli import main
from classpulse.operators import dashboard, focus, messages
from classpulse.operators.results import decode
from classpulse.sources.datasets import load
from classpulse.sources.tables import Table
from classpulse.sources.topics import topic_at
from classpulse.streaming.views import LiveFrontPage, LiveRecommendations, LiveViews
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import collect_sorted_tuples


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_command(*args):
        main(shlex.split(" ".join(args).format(data=tiny_dir, out=tmp_path)), spark)

    return run_command


def test_scans_and_replays_backfilled_insights(spark, tmp_path, run):
    table_arg = "--table {out}/insights"
    run(
        "backfill-focus --archive {data}/focus_events.parquet",
        table_arg,
        "--last 2025-02-09",
    )
    run(
        "backfill-learning --archive {data}/activity_events.parquet",
        table_arg,
        "--quarantine {out}/q",
    )
    run("compact", table_arg, "--output {out}/compact")
    filter_args = (
        "--table {out}/compact --equal type=STUDENT is_at_risk=true --since 2025-02-05"
    )
    run("scan", filter_args, "--save {out}/found")
    run("replay", filter_args, "--sink {out}/again.jsonl")

    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert all(
        "2025-02-05" <= str(day) <= "2025-02-09"
        for (day,) in collect_sorted_tuples(result_df, "date")
    )
    assert set(collect_sorted_tuples(result_df, "type", "is_at_risk")) == {
        ("STUDENT", True)
    }
    assert topic_at(f"{tmp_path}/again.jsonl").read(spark).count() == result_df.count()


@pytest.fixture(scope="module")
def parsed_dir(spark, tiny_dir, tmp_path_factory):
    """Parse the raw topics into typed Parquet datasets and return their directory."""
    data_dir = tmp_path_factory.mktemp("parsed")
    for topic, parse, name in (
        ("focus_messages", messages.parse_focus_events, "focus_events"),
        ("activity_messages", messages.parse_activity_events, "activity_events"),
        ("result_messages", messages.conform_insights, "insights"),
    ):
        parse(load(spark, tiny_dir, topic)).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "topic", "query"),
    [
        ("risk-changes", "focus_messages", "stream_at_risk"),
        ("alert-students", "result_messages", "stream_alert_students"),
    ],
)
def test_watch_job_consumes_raw_topic(
    spark, tmp_path, run, parsed_dir, job, topic, query
):
    run(
        f"watch --job {job} --source {{data}}/{topic}.parquet",
        "--output {out}/table --checkpoint {out}/checkpoint --mode finish",
    )
    assert_tables_equal(
        Table(spark, f"{tmp_path}/table").read(), run_reference_sql(parsed_dir, query)
    )


def test_identical_json_lines_are_not_deduplicated(spark, tmp_path, run):
    (tmp_path / "in.jsonl").mkdir()
    (tmp_path / "in.jsonl" / "sent").write_text(
        '{"correct":true}\n' * 9 + '{"correct":false}\n'
    )
    run(
        "watch --job deduplicated-focus --source {out}/in.jsonl",
        "--output {out}/table --checkpoint {out}/checkpoint --mode finish",
    )
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/table").read(), "events", "focus_index"
    ) == [(10, 90)]


def test_live_view_consumes_raw_topic(spark, tmp_path, run, parsed_dir):
    run(
        "live-views --view recommendations --source {data}/activity_messages.parquet",
        "--output {out}/view --checkpoint {out}/checkpoint --mode catch-up",
    )
    view = LiveRecommendations(spark, f"{tmp_path}/view")
    assert_tables_equal(
        view.read(), run_reference_sql(parsed_dir, "stream_recommendations")
    )


def test_saves_named_query_result(spark, tiny_dir, tmp_path, run):
    run("query --name leaderboard --data {data} --save {out}/leaders")
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/leaders"),
        run_reference_sql(tiny_dir, "leaderboard"),
    )


def test_error_lists_missing_required_options(run, capsys):
    with pytest.raises(SystemExit):
        run("store --source {out}/results")
    assert "--checkpoint, --table, --quarantine" in capsys.readouterr().err
