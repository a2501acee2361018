"""Spark session helpers and shared storage for intermediate job data."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from classpulse.sources.files import AtomicFolder

T = TypeVar("T")

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Spark's default timestamp type (INT96) has no statistics, so time filters can't skip data.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Shuffle files aren't reused once a step is materialized, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One micro-batch can need more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up the checkpoints of DataFrames that a long-running job no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which the library doesn't require."""
    builder = SparkSession.builder.appName("classpulse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: shuffle partitions if set, else default parallelism (min 8)."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or max(spark.sparkContext.defaultParallelism, 8))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="classpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/classpulse/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame like `checkpoint_frame`, but as Parquet to allow column pruning.

    A checkpoint inherits its plan's size estimate. Successive joins multiply those estimates
    until query planning is dominated by arithmetic on numbers with millions of digits.
    """
    return _materialize_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Temporary tables in the shared directory, deleted when the `with` block exits.

    Use `written` instead for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        parent, _, self._name = new_scratch_path(spark, "work").rpartition("/")
        self._parent = AtomicFolder(spark, parent)
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._parent.remove(self._name)

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back so it survives executor loss."""
        name = f"{self._name}/{uuid.uuid4().hex}"
        table = _materialize_parquet(rows, f"{self._parent.path}/{name}")
        self._tables[table] = name
        return table

    def write_and_measure(
        self, rows: DataFrame, *aggregates: str
    ) -> tuple[DataFrame, tuple]:
        """Like `write`, but also return observed SQL aggregates for use in iterative algorithms.

        The write tasks compute the aggregates, and Spark counts each task once even if it is retried.
        """
        observation = Observation()
        metric_columns = (
            F.expr(sql).alias(f"measure_{i}") for i, sql in enumerate(aggregates)
        )
        table = self.write(rows.observe(observation, *metric_columns))
        return table, tuple(observation.get.values())

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables created by `write` without waiting for the block to exit."""
        for table in tables:
            self._parent.remove(self._tables.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes and unpersist it when the block exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to improve cluster utilization; return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
