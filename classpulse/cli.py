"""Run a job or a predefined query.

A topic is kafka://SERVERS/NAME, a JSON Lines directory whose name ends in .jsonl, or a directory
of Parquet messages. All other locations are paths that Spark can read or write.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from classpulse.jobs import backfill, chains, intake, upkeep
from classpulse.jobs.retention import Retention
from classpulse.operators import lookups
from classpulse.operators.focus import deduplicated_department_windows
from classpulse.operators.insights import scan
from classpulse.operators.learning import silences
from classpulse.operators.messages import (
    conform_insights,
    parse_activity_events,
    parse_focus_events,
)
from classpulse.plans.catalog import QUERIES
from classpulse.rules import FOCUS_RULES, LEARNING_RULES, FocusRules, LearningRules
from classpulse.schemas import DATASETS
from classpulse.session import build_session
from classpulse.sources.datasets import Dataset
from classpulse.sources.insight_table import InsightTable, read_insights
from classpulse.sources.topics import ParsedTopic, topic_at
from classpulse.streaming import views
from classpulse.streaming.alerts import alert_cooldown_job, alert_students_job
from classpulse.streaming.focus import cutover_job, focus_job, student_trend_job
from classpulse.streaming.intake import intake_job
from classpulse.streaming.job import StreamJob, StreamSettings, window_job
from classpulse.streaming.learning import learning_job
from classpulse.streaming.store import insight_store_job

Command = Callable[[SparkSession, argparse.Namespace], None]

# Job name -> (source topic parser, job factory).
_WATCH_JOBS = {
    "risk-changes": (parse_focus_events, partial(student_trend_job, changes_only=True)),
    "deduplicated-focus": (
        parse_focus_events,
        partial(window_job, operator=deduplicated_department_windows),
    ),
    "silences": (parse_activity_events, partial(window_job, operator=silences)),
    "alert-cooldown": (conform_insights, alert_cooldown_job),
    "alert-students": (conform_insights, alert_students_job),
}
_VIEWS = {
    "newest": (lambda messages: messages, views.LiveViews),
    "kpis": (conform_insights, views.LiveKpis),
    "leaders": (parse_focus_events, views.DepartmentLeaders),
    "recommendations": (parse_activity_events, views.LiveRecommendations),
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_lateness(text: str) -> int | None:
    return None if text == "unlimited" else int(text)


def _parse_field_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# An option without a default is required.
_OPTIONS = {
    "source": {"help": "topic to read"},
    "sink": {"help": "topic to publish to", "type": topic_at},
    "table": {"help": "insight table"},
    "quarantine": {"help": "table for input that can't be used"},
    "output": {"help": "folder for the results"},
    "archive": {"help": "Parquet archive of typed events"},
    "requests": {"help": "Parquet table of posted activity"},
    "accounts": {"help": "Parquet table of accounts"},
    "departments": {"help": "Parquet table of the listed departments"},
    "data": {"help": "folder with the standard inputs"},
    "name": {"help": "ready-made query", "choices": sorted(QUERIES), "metavar": "NAME"},
    "route": {"choices": list(lookups.ROUTES)},
    "id": {"help": "the department, section, mentor or user to look up"},
    "totals": {"help": "table for the daily totals of expired insights"},
    "days": {"help": "whole days to keep before the newest", "type": int, "default": 7},
    "date-by-window": {
        "help": "date a result by the end of its window instead of its record time",
        "action": "store_true",
        "default": False,
    },
    "job": {"choices": list(_WATCH_JOBS)},
    "view": {"choices": list(_VIEWS), "default": "newest"},
    "save": {
        "help": "new Parquet folder for the rows, instead of showing them",
        "default": None,
    },
    "checkpoint": {"help": "folder in which the job keeps its progress"},
    "mode": {
        "help": "keep running, stop when caught up, or also close all windows for good",
        "choices": ["live", "catch-up", "finish"],
        "default": "live",
    },
    "batch-limit": {
        "help": "most files or records per micro-batch",
        "type": int,
        "default": None,
    },
    "trigger-seconds": {"type": float, "default": StreamSettings.trigger_seconds},
    "lateness-seconds": {
        "help": "how long a window waits for late rows, or 'unlimited'",
        "type": _parse_lateness,
        "default": StreamSettings.lateness_seconds,
    },
    "wall-clock": {
        "help": "close windows while idle",
        "action": "store_true",
        "default": False,
    },
    "window-seconds": {"type": int, "default": FOCUS_RULES.window_seconds},
    "summary-seconds": {"type": int, "default": LEARNING_RULES.summary_seconds},
    "alert-seconds": {"type": int, "default": LEARNING_RULES.alert_seconds},
    "alert-slide-seconds": {"type": int, "default": LEARNING_RULES.alert_slide_seconds},
    "first": {
        "help": "first date to replace",
        "type": date.fromisoformat,
        "default": None,
    },
    "last": {
        "help": "last date to replace",
        "type": date.fromisoformat,
        "default": None,
    },
    "as-of": {
        "help": "ISO time; default: the newest insight's",
        "type": _parse_timestamp,
        "default": None,
    },
    "since": {
        "help": "ISO time, by default in UTC",
        "type": _parse_timestamp,
        "default": None,
    },
    "until": {
        "help": "ISO time, by default in UTC",
        "type": _parse_timestamp,
        "default": None,
    },
    "equal": {
        "metavar": "FIELD=VALUE",
        "nargs": "+",
        "type": _parse_field_value,
        "default": (),
    },
}
_RUN_OPTIONS = ("checkpoint", "mode", "batch-limit", "trigger-seconds")
_STREAM_OPTIONS = ("source", *_RUN_OPTIONS)
_WINDOWED_OPTIONS = (
    *_STREAM_OPTIONS,
    "sink",
    "quarantine",
    "lateness-seconds",
    "wall-clock",
)
_FILTER_OPTIONS = ("table", "equal", "since", "until")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    return Dataset(path, DATASETS[name]).read(spark)


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    fields = StreamSettings.__dataclass_fields__
    return StreamSettings(
        **{name: value for name, value in vars(args).items() if name in fields}
    )


def _run_job(job: StreamJob, mode: str) -> None:
    if mode == "catch-up":
        job.catch_up()
    elif mode == "finish":
        job.finish()
    else:
        with job.live():
            job.spark.streams.awaitAnyTermination()


def _read_filtered_insights(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    equality_filters = dict(args.equal)
    date_range = (ts and ts.astimezone(UTC).date() for ts in (args.since, args.until))
    insights = read_insights(
        spark, args.table, equality_filters.get("type"), *date_range
    )
    return scan(insights, equality_filters, args.since, args.until)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


@_register_command("focus", *_WINDOWED_OPTIONS, "window-seconds")
def _cmd_focus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute focus results and mentor alerts from raw answers."""
    source = topic_at(args.source, args.batch_limit)
    rules = FocusRules(args.window_seconds)
    _run_job(
        focus_job(
            spark,
            source,
            args.sink,
            args.quarantine,
            _build_stream_settings(args),
            rules,
        ),
        args.mode,
    )


@_register_command(
    "learning",
    *_WINDOWED_OPTIONS,
    "summary-seconds",
    "alert-seconds",
    "alert-slide-seconds",
)
def _cmd_learning(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute learning summaries and low-engagement alerts from raw activity."""
    source = topic_at(args.source, args.batch_limit)
    rules = LearningRules(
        summary_seconds=args.summary_seconds,
        alert_seconds=args.alert_seconds,
        alert_slide_seconds=args.alert_slide_seconds,
    )
    _run_job(
        learning_job(
            spark,
            source,
            args.sink,
            args.quarantine,
            _build_stream_settings(args),
            rules,
        ),
        args.mode,
    )


@_register_command("store", *_STREAM_OPTIONS, "table", "quarantine", "date-by-window")
def _cmd_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append published results to the insight table."""
    source = topic_at(args.source, args.batch_limit)
    table = args.table
    settings = _build_stream_settings(args)
    job = insight_store_job(
        spark, source, table, args.quarantine, settings, args.date_by_window
    )
    _run_job(job, args.mode)


@_register_command(
    "cutover",
    *_STREAM_OPTIONS,
    "archive",
    "table",
    "quarantine",
    "lateness-seconds",
    "wall-clock",
)
def _cmd_cutover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the insight table from the answer archive, then switch to streaming raw answers."""
    archive = _read_dataset(spark, args.archive, "focus_events")
    table = InsightTable(spark, args.table)
    source = topic_at(args.source, args.batch_limit)
    job, _ = cutover_job(
        archive, source, table, args.quarantine, _build_stream_settings(args)
    )
    _run_job(job, args.mode)


@_register_command("live-front-page", *_STREAM_OPTIONS, "departments", "output")
def _cmd_live_front_page(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the dashboard's front page from the published results."""
    page = views.LiveFrontPage(
        spark, args.output, _read_dataset(spark, args.departments, "departments")
    )
    _run_job(
        page.job(topic_at(args.source, args.batch_limit), _build_stream_settings(args)),
        args.mode,
    )


@_register_command("live-views", *_STREAM_OPTIONS, "view", "output")
def _cmd_live_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a live view of the latest results, KPIs, department leaders or recommendations."""
    parse, view_cls = _VIEWS[args.view]
    source = ParsedTopic(topic_at(args.source, args.batch_limit), parse)
    _run_job(
        view_cls(spark, args.output).job(source, _build_stream_settings(args)),
        args.mode,
    )


@_register_command(
    "watch", *_STREAM_OPTIONS, "job", "output", "lateness-seconds", "wall-clock"
)
def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append risk changes, inactivity gaps, deduplicated focus or processed alerts to a table."""
    parse, job_factory = _WATCH_JOBS[args.job]
    source = ParsedTopic(topic_at(args.source, args.batch_limit), parse)
    _run_job(
        job_factory(spark, source, args.output, _build_stream_settings(args)), args.mode
    )


@_register_command("intake", "requests", "sink", "quarantine")
def _cmd_intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, enrich and publish activity requests."""
    requests = _read_dataset(spark, args.requests, "activity_requests")
    intake.publish_activity(requests, args.sink, args.quarantine)


@_register_command("live-intake", *_RUN_OPTIONS, "requests", "sink", "quarantine")
def _cmd_live_intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, enrich and publish activity requests as new files arrive."""
    source = Dataset(args.requests, DATASETS["activity_requests"], args.batch_limit)
    _run_job(
        intake_job(
            spark, source, args.sink, args.quarantine, _build_stream_settings(args)
        ),
        args.mode,
    )


@_register_command(
    "backfill-focus", "archive", "table", "first", "last", "window-seconds"
)
def _cmd_backfill_focus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute focus results from the answer archive."""
    events = _read_dataset(spark, args.archive, "focus_events")
    table = InsightTable(spark, args.table)
    backfill.backfill_focus(
        events, table, args.first, args.last, FocusRules(args.window_seconds)
    )


@_register_command("backfill-learning", "archive", "table", "quarantine")
def _cmd_backfill_learning(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute learning summaries and alerts from the activity archive."""
    events = _read_dataset(spark, args.archive, "activity_events")
    backfill.backfill_learning(events, InsightTable(spark, args.table), args.quarantine)


@_register_command("dashboard", "table", "departments", "output", "as-of")
def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all dashboard views as one snapshot."""
    departments = _read_dataset(spark, args.departments, "departments")
    upkeep.refresh_dashboard_snapshot(
        read_insights(spark, args.table), departments, args.output, args.as_of
    )


@_register_command("compact", "table", "output")
def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the insight table, deduplicating redelivered rows."""
    upkeep.compact_insights(read_insights(spark, args.table), args.output)


@_register_command("retain", "table", "output", "totals", "days")
def _cmd_retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy insights that are recent or still displayed, and roll up the rest into daily totals."""
    if args.output.rstrip("/") == args.table.rstrip("/"):
        raise ValueError("The kept insights need a table of their own.")
    Retention(spark, args.output, args.totals).apply(
        read_insights(spark, args.table), args.days
    )


@_register_command("lookup", "table", "route", "id")
def _cmd_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the dashboard results for one ID as JSON Lines."""
    results = lookups.look_up(
        read_insights(spark, args.table), args.route, args.id
    ).orderBy("rank")
    for (line,) in results.selectExpr(
        "to_json(struct(*), map('timeZone', 'UTC'))"
    ).toLocalIterator():
        print(line)


@_register_command("scan", *_FILTER_OPTIONS, "save")
def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter insights by field values and time range."""
    _write_or_show(_read_filtered_insights(spark, args), args.save)


@_register_command("replay", *_FILTER_OPTIONS, "sink")
def _cmd_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the selected insights as JSON."""
    upkeep.replay_insights(_read_filtered_insights(spark, args), args.sink)


@_register_command("focus-chain", "source", "output")
def _cmd_focus_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the focus pipeline end to end, from a bounded topic of raw answers to KPIs."""
    chains.run_focus_pipeline(spark, topic_at(args.source), args.output).show()


@_register_command("learning-chain", "requests", "accounts", "output")
def _cmd_learning_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the learning pipeline end to end, from activity requests to stored recommendations."""
    requests = _read_dataset(spark, args.requests, "activity_requests")
    accounts = _read_dataset(spark, args.accounts, "accounts")
    chains.run_learning_pipeline(requests, accounts, args.output)


@_register_command("query", "name", "data", "save")
def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.save)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="classpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            kwargs = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in kwargs, **kwargs
            )
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("classpulse").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
