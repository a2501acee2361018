"""Streaming jobs that process answer events.

Open windows are aggregated in Spark's state store. Closed windows are final, so each micro-batch
computes trends and streaks with the same functions as the batch backfill, resuming from state
tables that hold the latest window for each student and section.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.jobs.backfill import load_window_counts
from classpulse.operators import focus, messages
from classpulse.operators.frames import last_per_key, get_max_timestamp
from classpulse.operators.results import to_insights, encode
from classpulse.rules import FOCUS_RULES, FocusRules
from classpulse.session import Workspace, cached, run_concurrently
from classpulse.sources.insight_table import InsightTable
from classpulse.sources.tables import Batch, KeyedTable
from classpulse.sources.topics import Topic
from classpulse.streaming.job import Handler, Source, StreamJob, StreamSettings

_STUDENT_TREND_SCHEMA = schemas.select_columns(
    schemas.STORED_INSIGHT,
    "user_id",
    *schemas.WINDOW,
    *schemas.RESULT_FIELDS_BY_TYPE[schemas.STUDENT]
)
_RISK_CHANGE_SCHEMA = {
    "user_id": "string",
    "window_end": "timestamp",
    "action": "string",
    "accuracy": "double",
    "low_windows": "bigint",
}


class _LastWindowState(KeyedTable):
    """A state table holding the latest closed window for each key.

    Call `advance` only after writing the batch's output. A replayed batch then either reads the
    previous state or has no output left to write.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        keys: tuple[str, ...],
        locality: Column,
        **metric_types: str
    ):
        columns = {
            **schemas.select_columns(schemas.FOCUS_EVENT, *keys),
            "window_start": "timestamp",
        }
        path = job.state_path(name)
        super().__init__(
            job.spark, path, {**columns, **metric_types}, keys, locality=locality
        )

    def advance(self, windows: DataFrame, batch: Batch) -> None:
        df = windows.selectExpr(*self.columns)
        self.upsert(last_per_key(df, self.keys, ["window_start"]), batch)


def _create_student_window_state(job: StreamJob) -> _LastWindowState:
    metric_types = {"accuracy": "double", "low_streak": "bigint"}
    return _LastWindowState(
        job, "students", ("user_id",), ids.section_clustering_key(), **metric_types
    )


def _make_stateful_handler(
    job: StreamJob, rules: FocusRules, emit: Handler | None
) -> Handler:
    """Return a handler that emits insights from closed-window counts, then updates the state."""
    student_state = _create_student_window_state(job)
    section_state = _LastWindowState(
        job, "sections", focus.SECTION_KEYS, ids.section_id(), focus_index="double"
    )

    def process_batch(window_counts: DataFrame, batch: Batch) -> None:
        students = focus.aggregate_student_windows(window_counts, rules)
        students = focus.with_student_trend(
            students, rules, student_state.lookup(window_counts)
        )
        sections = focus.aggregate_section_windows(window_counts)
        sections = focus.with_section_trend(
            sections, rules, section_state.lookup(window_counts)
        )
        departments = focus.aggregate_department_windows(window_counts)
        with cached(students), cached(sections):
            # Kafka can't detect replays, but a state commit proves the batch was already emitted.
            if emit and not (
                student_state.includes(batch) or section_state.includes(batch)
            ):
                results = focus.combine_focus_results(
                    students, sections, departments, rules
                )
                emit(to_insights(results), batch)
            run_concurrently(
                job.spark,
                lambda: student_state.advance(students, batch),
                lambda: section_state.advance(sections, batch),
            )

    return process_batch


def _add_results_query(
    job: StreamJob, answers: DataFrame, rules: FocusRules, emit: Handler
) -> None:
    window_counts = focus.preaggregate_answers(
        job.watermarked(answers, "ts", rules.window_seconds), rules
    )
    job.each_batch(
        "results", job.released(window_counts), _make_stateful_handler(job, rules, emit)
    )


def focus_job(
    spark: SparkSession,
    source: Source,
    sink: Topic,
    quarantine: str,
    settings: StreamSettings,
    rules: FocusRules = FOCUS_RULES,
) -> StreamJob:
    """Build a job that computes focus insights from raw answers and publishes them as JSON.

    The output contains student, section and department results, as well as mentor alerts.
    """
    job = StreamJob(spark, settings)

    def publish(insights: DataFrame, batch: Batch) -> None:
        sink.publish(encode(insights, schemas.FOCUS_TYPES), str(batch))

    raw_answers = job.read(source)
    _add_results_query(job, messages.parse_focus_events(raw_answers), rules, publish)
    job.append_to(
        "quarantine", messages.find_malformed_answers(raw_answers), quarantine
    )
    return job


def cutover_job(
    archive: DataFrame,
    source: Source,
    table: InsightTable,
    quarantine: str,
    settings: StreamSettings,
    rules: FocusRules = FOCUS_RULES,
) -> tuple[StreamJob, datetime | None]:
    """Backfill the table once from an answer archive and return the streaming job and cutover time.

    The cutover is the end of the archive's last window, or None if the archive is empty. Trends and
    streaks resume from each student's and section's last archived window. Raw answers from before
    the cutover are quarantined because the archive is the source of truth for those windows.
    """
    job = StreamJob(archive.sparkSession, settings)

    def backfill_archive() -> str:
        with Workspace(job.spark) as workspace:
            window_counts = workspace.write(focus.preaggregate_answers(archive, rules))
            load_window_counts(window_counts, table, rules=rules)
            _make_stateful_handler(job, rules, None)(
                window_counts, job.batch("archive", 0)
            )
            return str(get_max_timestamp(window_counts, "window.end") or "")

    stored_cutover = job.once("cutover", backfill_archive)
    cutover = datetime.fromisoformat(stored_cutover) if stored_cutover else None
    is_before_cutover = F.col("ts") < cutover if cutover else F.lit(False)
    raw_answers = job.read(source)
    _add_results_query(
        job,
        messages.parse_focus_events(raw_answers.filter(~is_before_cutover)),
        rules,
        table.append_batch,
    )
    rejected_answers = messages.find_rejected_answers(
        raw_answers, is_before_cutover, "before_cutover"
    )
    job.append_to("quarantine", rejected_answers, quarantine)
    return job, cutover


def student_trend_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: StreamSettings,
    rules: FocusRules = FOCUS_RULES,
    changes_only: bool = False,
) -> StreamJob:
    """Build a job that aggregates typed answers into student windows with trends and risk flags.

    Results are appended to the table at `output`. With `changes_only`, a row is written only when
    a student becomes at risk or recovers.
    """
    job = StreamJob(spark, settings)
    student_state = _create_student_window_state(job)
    table = job.output_table(
        output, _RISK_CHANGE_SCHEMA if changes_only else _STUDENT_TREND_SCHEMA
    )

    def process_batch(window_counts: DataFrame, batch: Batch) -> None:
        scored_windows = focus.score_students(window_counts, rules)
        students = focus.with_student_trend(
            scored_windows, rules, student_state.lookup(window_counts)
        )
        with cached(students):
            table.append(
                (
                    focus.detect_risk_changes(students, rules)
                    if changes_only
                    else students
                ),
                batch,
            )
            student_state.advance(students, batch)

    answers = job.watermarked(job.read(source), "ts", rules.window_seconds)
    window_counts = focus.add_up(
        focus.to_windowed_answer_counts(answers, rules), "user_id", "window"
    )
    job.each_batch(
        "trends", job.released(window_counts.drop("last_event")), process_batch
    )
    return job
