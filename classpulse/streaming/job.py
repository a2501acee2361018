"""Shared streaming job infrastructure: checkpointing, watermark heartbeats and three run modes.

Spark closes a window only when a later row advances the watermark, so a job unions heartbeat rows
into its input: an optional wall-clock heartbeat per micro-batch, and a far-future heartbeat once
the input is marked complete. Heartbeats advance the watermark and are then filtered out.

Spark's watermark starts at the Unix epoch and drops anything older. To support earlier events,
timestamps are shifted forward by a whole number of windows while rows are in the state store.
"""

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType, StructType, TimestampType

from classpulse.functions.times import DAY_SECONDS, MICROS_PER_SECOND
from classpulse.operators.frames import empty_frame, union
from classpulse.schemas import ColumnTypes
from classpulse.session import cached, default_settings, get_state_partitions
from classpulse.sources.datasets import Dataset
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import Batch, AutoCompactingTable, Table
from classpulse.sources.topics import ParsedTopic, Topic

log = logging.getLogger(__name__)

Source = Dataset | Topic | ParsedTopic
Handler = Callable[[DataFrame, Batch], None]

_UNBOUNDED_LATENESS_SECONDS = 10_000 * 366 * DAY_SECONDS
_SINCE_YEAR_ONE_SECONDS = 1970 * 366 * DAY_SECONDS
_END_OF_INPUT = "end-of-input"
_FINISHED = "finished"
_LATE_ROWS_SCHEMA = {"query": "string", "batch": "bigint", "dropped": "bigint"}
_POLL_SECONDS = 0.1
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(get_state_partitions(spark)),
        # Keep state on disk instead of the heap, and checkpoint only each batch's changelog.
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would add a read to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Merge sessions before the shuffle so that a hot key doesn't overload one task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }


def _shift_timestamps(value: Column, data_type: DataType, seconds: int) -> Column:
    """Shift a column's timestamps by `seconds`, including those nested in structs."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(F.unix_micros(value) + seconds * MICROS_PER_SECOND)
    if isinstance(data_type, StructType):
        fields = [
            _shift_timestamps(value[f.name], f.dataType, seconds).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, watermark and trigger settings for a streaming job.

    lateness_seconds: how long a window stays open after its end; later rows are dropped. None
        keeps all windows open until the end of the input, so no rows are dropped as late.
    wall_clock: also advance the watermark with processing time, even while the source is idle. A
        backlog is then late unless read in one batch, so sources with a batch limit are rejected.
    trigger_seconds: the micro-batch trigger interval in live mode.
    """

    checkpoint: str
    lateness_seconds: int | None = 5
    wall_clock: bool = False
    trigger_seconds: float = 5


class StreamJob:
    """Manages one job's streaming queries. Run them with `live`, `catch_up` or `finish`."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        self._checkpoint = AtomicFolder(spark, settings.checkpoint)
        self._clock = AtomicFolder(spark, self.state_path("clock"))
        self._writers: dict[str, DataStreamWriter] = {}
        self._queries: dict[str, StreamingQuery] = {}
        self._late_rows = AutoCompactingTable(
            spark, self.state_path("late_rows"), _LATE_ROWS_SCHEMA
        )
        self._reported: dict[str, int] = {}
        self._throttled = False
        self._shift_seconds = 0
        # Batch IDs restart with a new checkpoint, so sinks need a unique ID per checkpoint.
        self._id = self.once("job-id", lambda: uuid.uuid4().hex)

    def once(self, name: str, compute_value: Callable[[], str]) -> str:
        """Return a checkpointed string, computing and persisting it on the first run."""
        if not self._checkpoint.has(name):
            self._checkpoint.write_text(name, compute_value())
        return self._checkpoint.read_text(name)

    def state_path(self, name: str) -> str:
        """Return a path in the checkpoint directory for state stored alongside Spark's own."""
        return f"{self._checkpoint.path}/{name}"

    def read(self, source: Source) -> DataFrame:
        """Read a source as a streaming DataFrame."""
        self._throttled |= source.batch_limit is not None
        if self._throttled and self.settings.wall_clock:
            raise ValueError(
                "A batch limit can't be combined with the wall clock, which would close the "
                "windows of the input that is still waiting."
            )
        return source.stream(self.spark)

    def batch(self, name: str, batch_id: int) -> Batch:
        """Return an identifier for one of this job's writes that is stable across restarts."""
        return Batch(f"{name}-{self._id}", batch_id)

    def watermarked(
        self, df: DataFrame, time_column: str = "ts", *window_seconds: int
    ) -> DataFrame:
        """Apply a watermark driven by both event time and the job's heartbeats.

        Event time is shifted by a common multiple of one week and `window_seconds`; `released`
        reverses the shift.
        """
        period = math.lcm(7 * DAY_SECONDS, *window_seconds)
        self._shift_seconds = -(-_SINCE_YEAR_ONE_SECONDS // period) * period
        self._clock.create()
        heartbeats = self.spark.readStream.text(self._clock.path)
        heartbeats = heartbeats.selectExpr(
            "timestamp_micros(CAST(value AS bigint)) AS tick"
        )
        if self.settings.wall_clock:
            rate_stream = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            heartbeats = union(
                heartbeats, rate_stream.selectExpr("current_timestamp() AS tick")
            )
        lateness = self.settings.lateness_seconds
        return (
            union(df, heartbeats.selectExpr("tick", f"tick AS {time_column}"))
            .withColumn(
                time_column,
                _shift_timestamps(
                    F.col(time_column), TimestampType(), self._shift_seconds
                ),
            )
            .withWatermark(
                time_column,
                f"{_UNBOUNDED_LATENESS_SECONDS if lateness is None else lateness} seconds",
            )
            # The second condition is always false, but its nondeterminism blocks predicate pushdown.
            # Without it, this filter and later ones would drop the heartbeats before the watermark.
            .filter("tick IS NULL OR spark_partition_id() < 0")
            .drop("tick")
        )

    def released(self, aggregated: DataFrame) -> DataFrame:
        """Restore the original timestamps in an aggregate of `watermarked` rows."""
        offset_seconds = -self._shift_seconds
        return aggregated.select(
            *(
                _shift_timestamps(F.col(f.name), f.dataType, offset_seconds).alias(
                    f.name
                )
                for f in aggregated.schema
            )
        )

    def late_rows(self) -> DataFrame:
        """Return the `dropped` count for each micro-batch that dropped late rows.

        Spark counts after aggregation, so a batch's late rows for one key and window count as one.
        """
        return self._late_rows.read()

    def _record_late_rows(self, name: str) -> None:
        query = self._queries.get(name)
        progress = query and query.lastProgress
        if progress and progress.batchId > self._reported.get(name, -1):
            if dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                self._reported[name] = batch_id = progress.batchId
                log.warning(
                    "Batch %s of %s dropped %s rows as late.", batch_id, name, dropped
                )
                metrics = self.spark.range(1).select(
                    *map(F.lit, (name, batch_id, dropped))
                )
                self._late_rows.append(
                    metrics.toDF(*_LATE_ROWS_SCHEMA), self.batch(name, batch_id)
                )

    def each_batch(
        self, name: str, df: DataFrame, handler: Handler, cache: bool = True
    ) -> None:
        """Register a query that passes each micro-batch to `handler`.

        A failed batch is replayed, so `handler` must pass the batch identifier to its writes to
        keep them idempotent. With `cache` (required for stateful queries), each batch is computed
        exactly once, however often `handler` uses it, and empty batches are skipped.
        """
        columns = dict(df.dtypes)

        def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
            if self._checkpoint.has(_FINISHED):
                raise RuntimeError(
                    f"The job at {self._checkpoint.path} has closed all windows for good and "
                    "can't take new input. Start one with a new checkpoint."
                )
            self._record_late_rows(name)
            batch = self.batch(name, batch_id)
            unpacked = micro_batch.select("packed.*")
            # A stateful query's session disables adaptive query execution, including skew join
            # handling. The union rebinds the DataFrame to the job's session.
            batch_df = union(empty_frame(self.spark, columns), unpacked)
            if not cache:
                handler(batch_df, batch)
                return
            with cached(unpacked):
                if unpacked.count():
                    handler(batch_df, batch)

        # Packing rows into a struct hides the state store's partitioning. Otherwise Spark misses
        # the cache whenever a plan uses the batch twice, and reruns the stateful operators.
        packed = df.selectExpr("struct(*) AS packed")
        self._writers[name] = packed.writeStream.foreachBatch(process_batch)

    def output_table(self, path: str, columns: ColumnTypes) -> Table:
        """Create an output table that reads as empty until the first rows are written."""
        table = AutoCompactingTable(self.spark, path, columns)
        table.create()
        return table

    def append_to(self, name: str, df: DataFrame, path: str) -> None:
        """Register a query that appends `df` to the table at `path` with exactly-once semantics."""
        self.each_batch(name, df, self.output_table(path, dict(df.dtypes)).append)

    @contextmanager
    def live(self) -> Iterator[dict[str, StreamingQuery]]:
        """Process input as it arrives until the context exits. Yield the active queries by name."""
        interval = f"{round(self.settings.trigger_seconds * 1000)} milliseconds"
        with self._running(processingTime=interval) as queries:
            yield queries

    def catch_up(self) -> None:
        """Process all available input, then stop. Open windows carry over to the next run."""
        with self._running(availableNow=True) as queries:
            for query in queries.values():
                query.awaitTermination()

    def finish(self) -> None:
        """Process the remaining input and close all windows. Any further input is an error."""
        if self._throttled:
            # Drain the backlog first, or the final heartbeat would be processed ahead of it.
            self.catch_up()
        self.end_input()
        self.catch_up()
        if self._shift_seconds and not self._checkpoint.has(_FINISHED):
            self._checkpoint.write_text(_FINISHED, "")

    def end_input(self) -> None:
        """Emit a far-future heartbeat so that the next micro-batches close all windows."""
        if not self._clock.has(_END_OF_INPUT):
            self._clock.write_text(
                _END_OF_INPUT, str(2 * _UNBOUNDED_LATENESS_SECONDS * MICROS_PER_SECOND)
            )

    def has_reached(self, target_time: datetime) -> bool:
        """Return whether all running queries have closed their windows up to `target_time`."""
        shifted_time = target_time + timedelta(seconds=self._shift_seconds)
        return all(
            _has_caught_up_to(query, shifted_time) for query in self._queries.values()
        )

    @contextmanager
    def _running(self, **trigger: str | bool) -> Iterator[dict[str, StreamingQuery]]:
        queries = self._queries = {}
        try:
            with default_settings(self.spark, _stream_defaults(self.spark)):
                for name, writer in self._writers.items():
                    writer = writer.option("checkpointLocation", self.state_path(name))
                    queries[name] = writer.trigger(**trigger).start()
            yield queries
            for name, query in queries.items():
                query.stop()
                self._record_late_rows(name)
        finally:
            for query in queries.values():
                query.stop()


def window_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: StreamSettings,
    operator: Callable[[DataFrame], DataFrame],
    window_seconds: int = DAY_SECONDS,
    where: Column | str = "true",
) -> StreamJob:
    """Build a job that runs a windowed operator on typed events and appends closed windows to `output`.

    Set `window_seconds` unless the window length divides a week evenly. The operator sees shifted
    timestamps, so date predicates belong in `where`, which filters its results.
    """
    job = StreamJob(spark, settings)
    events = job.watermarked(job.read(source), "ts", window_seconds)
    job.append_to("windows", job.released(operator(events)).filter(where), output)
    return job


def _has_caught_up_to(query: StreamingQuery, target_time: datetime) -> bool:
    """Return whether the watermark has reached `target_time`. Without one, drain available input."""
    if error := query.exception():
        raise error
    if query.lastProgress is None:
        return False
    watermark = query.lastProgress.eventTime.get("watermark")
    if watermark is None:
        query.processAllAvailable()
        return True
    return datetime.fromisoformat(watermark) >= target_time


def run_until(target_time: datetime, *jobs: StreamJob) -> None:
    """Run jobs concurrently in live mode until all windows ending by `target_time` are closed."""
    with ExitStack() as stack:
        for job in jobs:
            stack.enter_context(job.live())
        while jobs := [job for job in jobs if not job.has_reached(target_time)]:
            time.sleep(_POLL_SECONDS)
