"""Versioned Parquet tables with atomic, retryable commits.

Each write goes to a new directory and is committed by a numbered JSON manifest listing the table's
active directories. Files are never overwritten, so a job can read the table it is modifying, failed
writes are invisible to readers, and replayed micro-batches are detected and skipped.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.frames import (
    empty_frame,
    null_safe_join,
    last_per_key,
    conform_to_schema,
)
from classpulse.schemas import ColumnTypes, to_ddl
from classpulse.session import default_settings, run_concurrently, get_state_partitions
from classpulse.sources.files import AtomicFolder

# Partition directories, e.g. "bucket=3". None selects all partitions.
PartitionSelection = Collection[str] | None

_WRITE_ID_COLUMN = "write_id"
_VERSIONS_DIR = "_versions"
_ALL_ROWS_PREDICATE = "true"

# Opening a small file costs more than writing it, so even small writes benefit from many tasks.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Listing a few hundred directories on the driver is faster than launching a Spark job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}


class ConcurrentWriteError(RuntimeError):
    """A replace was not committed because another job concurrently replaced rows in the table."""


class Batch(NamedTuple):
    """Identifier for a streaming query's micro-batch that is stable across restarts."""

    query: str
    number: int

    def __str__(self) -> str:
        return f"{self.query}-{self.number:010}"


@dataclass
class _Version:
    """The manifest for one table version.

    For each write ID, `writes` holds the SQL predicates matching its replaced rows, `parts` its
    active partition directories, and `rewrites` the number of times its rows have been rewritten.
    `batches` holds the last committed micro-batch of each streaming query.
    """

    columns: ColumnTypes | None
    buckets: int
    number: int = 0
    replacements: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    rewrites: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"{self.number:010}.json"

    @property
    def paths(self) -> list[str]:
        """The data and manifest paths of this version, relative to the table root."""
        return [
            *(f"{_WRITE_ID_COLUMN}={write_id}" for write_id in self.writes),
            f"{_VERSIONS_DIR}/{self.file}",
        ]

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.query, -1) >= batch.number

    def strike(
        self, predicate: str, partitions: PartitionSelection, read_version: "_Version"
    ) -> None:
        """Logically delete matching rows or partitions, keeping appends after `read_version`."""
        if self.replacements != read_version.replacements:
            raise ConcurrentWriteError(
                "Another job replaced rows of this table in the meantime."
            )
        self.replacements += 1
        for write_id in read_version.writes:
            if predicate != _ALL_ROWS_PREDICATE:
                self.writes[write_id].append(predicate)
            elif partitions is not None and (
                remaining := sorted(set(self.parts[write_id]) - set(partitions))
            ):
                self.parts[write_id] = remaining
            else:
                self.forget(write_id)

    def forget(self, write_id: str) -> None:
        del self.writes[write_id], self.parts[write_id]
        self.rewrites.pop(write_id, None)


class Table:
    """A versioned table at `path`, partitioned by the `partition_by` columns.

    If `columns` is omitted, the schema is inferred from the first write. Writes that specify a
    `batch` are idempotent. Concurrent appends are safe, but if two jobs replace rows concurrently,
    the later commit fails.

    To limit storage use in long-running jobs, files written by this instance are deleted once they
    have been unreferenced for `keep_seconds`. Files from other runs are never deleted.
    """

    keep_seconds: float = 3600

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.partition_by = list(partition_by)
        self._versions = AtomicFolder(spark, f"{self.path}/{_VERSIONS_DIR}")
        self._new_buckets = get_state_partitions(spark)
        self._own_last_used: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def includes(self, batch: Batch) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self._current().includes(batch)

    def create(self) -> None:
        """Commit the schema of a new table so that readers find it empty rather than missing."""
        if not self.exists():
            self._try_commit(self._current())

    def parts(self) -> Counter[str]:
        """Return the number of active directories for each partition."""
        return Counter(
            partition
            for partitions in self._current().parts.values()
            for partition in partitions
        )

    def read(self, partitions: PartitionSelection = None) -> DataFrame:
        """Read a snapshot isolated from later writes, listing only the selected `partitions`."""
        return self._rows(self._current(), partitions)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to the table."""
        self._change(self._current(), df, None, batch)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        where: str = _ALL_ROWS_PREDICATE,
    ) -> None:
        """Replace the rows matching the SQL predicate `where` (all rows by default) with `df`."""
        self._change(self._current(), df, where, batch)

    def compact(self, partitions: PartitionSelection = None) -> None:
        """Compact each selected partition into one directory so reads list and open fewer files."""
        if partitions is None or partitions:
            version = self._current()
            self._change(
                version,
                self._rows(version, partitions),
                _ALL_ROWS_PREDICATE,
                None,
                partitions,
            )

    def _current(self) -> _Version:
        latest_manifest = self._versions.last_match("*.json")
        if latest_manifest is None:
            return _Version(self.columns, self._new_buckets)
        return _Version(**json.loads(self._versions.read_text(latest_manifest)))

    def _try_commit(self, version: _Version) -> bool:
        """Commit under the next version number, returning False if another job claimed it first."""
        version.number += 1
        try:
            self._versions.write_text(version.file, json.dumps(asdict(version)))
        except FileExistsError:
            return False
        return True

    def _scan(self, version: _Version, partitions: PartitionSelection) -> DataFrame:
        if version.columns is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        columns = {**version.columns, _WRITE_ID_COLUMN: "string"}
        paths = [
            f"{self.path}/{_WRITE_ID_COLUMN}={write_id}/{partition}"
            for write_id, active_partitions in version.parts.items()
            for partition in active_partitions
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_frame(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        with default_settings(self.spark, _DRIVER_LISTING_SETTINGS):
            df = reader.parquet(*paths)
        for predicate in sorted(set().union(*version.writes.values())):
            affected_ids = [
                write_id
                for write_id, predicates in version.writes.items()
                if predicate in predicates
            ]
            df = df.filter(
                ~F.col(_WRITE_ID_COLUMN).isin(affected_ids)
                | F.expr(f"({predicate}) IS NOT TRUE")
            )
        return df.selectExpr(*columns)

    def _rows(self, version: _Version, partitions: PartitionSelection) -> DataFrame:
        return self._scan(version, partitions).drop(_WRITE_ID_COLUMN)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by)

    def _change(
        self,
        read_version: _Version,
        df: DataFrame,
        replace_where: str | None,
        batch: Batch | None,
        partitions: PartitionSelection = None,
    ) -> None:
        if read_version.includes(batch):
            return
        columns = read_version.columns or dict(df.dtypes)
        write_id = f"{read_version.number + 1:010}-{uuid.uuid4().hex[:8]}"
        write_dir = f"{_WRITE_ID_COLUMN}={write_id}"
        self._save(conform_to_schema(df, columns), f"{self.path}/{write_dir}")
        output_folder = AtomicFolder(self.spark, f"{self.path}/{write_dir}")
        new_partitions = (
            output_folder.subfolders(self.partition_by) if self.partition_by else [""]
        )
        while True:
            version = self._current()
            previous_paths = version.paths
            if replace_where:
                version.strike(replace_where, partitions, read_version)
            if batch:
                version.batches[batch.query] = batch.number
            version.columns = columns
            if new_partitions:
                version.writes[write_id], version.parts[write_id] = [], new_partitions
                if replace_where:
                    version.rewrites[write_id] = 1 + max(
                        read_version.rewrites.values(), default=0
                    )
            if self._try_commit(version):
                break
        self._tidy(
            made=[write_dir, f"{_VERSIONS_DIR}/{version.file}"],
            used_until_now=previous_paths,
        )

    def _tidy(self, made: list[str], used_until_now: list[str]) -> None:
        now = time.monotonic()
        last_used = self._own_last_used
        last_used.update(
            dict.fromkeys([*made, *last_used.keys() & used_until_now], now)
        )
        for path in [
            path
            for path, used_at in last_used.items()
            if now - used_at > self.keep_seconds
        ]:
            AtomicFolder(self.spark, self.path).remove(path)
            del last_used[path]


class AutoCompactingTable(Table):
    """A table that uses tiered compaction to support unbounded streaming appends.

    Directories with the same rewrite count are merged once there are `max_writes` of them. Both the
    directory count and the rewrites per row therefore grow logarithmically with the append count.
    """

    max_writes = 32

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows and compact as needed, deferring to any job that compacts concurrently."""
        super().append(df, batch)
        with suppress(ConcurrentWriteError):
            while tier := self._crowd():
                self._change(tier, self._rows(tier, None), _ALL_ROWS_PREDICATE, None)

    def _crowd(self) -> _Version | None:
        """Return the current version restricted to the tier due for compaction, or None."""
        version = self._current()
        levels = {
            write_id: version.rewrites.get(write_id, 0) for write_id in version.writes
        }
        for target_level, num_writes in Counter(levels.values()).most_common(1):
            if num_writes >= self.max_writes:
                for write_id in (
                    other_id for other_id in levels if levels[other_id] != target_level
                ):
                    version.forget(write_id)
                return version
        return None


class KeyedTable(Table):
    """A single-writer, merge-on-read table with one row per key. Upserts write only changed rows.

    Reads deduplicate by key, keeping the greatest `newest_by` and breaking ties by latest write.

    Rows are bucketed by a hash of `locality`, an expression over the keys that defaults to the
    first key. Lookups list and read only the required buckets, and each bucket is compacted
    independently after `max_writes` upserts. The bucket count is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_writes: int = 16,
        locality: Column | None = None,
    ):
        super().__init__(spark, path, columns, ["bucket"])
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.max_writes = max_writes
        self._locality = F.col(self.keys[0]) if locality is None else locality

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on the key columns it contains."""
        version = self._current()
        if not version.writes:
            return self._rows(version, None)
        buckets = keys_df.select(self._bucket(version)).distinct().collect()
        return self._rows(
            version, {f"bucket={bucket}" for (bucket,) in buckets}, keys_df
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert or update rows. `df` must contain at most one row per key."""
        self.append(df, batch)
        self.compact(
            {
                partition
                for partition, count in self.parts().items()
                if count > self.max_writes
            }
        )

    def _bucket(self, version: _Version) -> Column:
        return F.pmod(F.xxhash64(self._locality), F.lit(version.buckets))

    def _save(self, df: DataFrame, path: str) -> None:
        df = df.withColumn("bucket", self._bucket(self._current()))
        with default_settings(self.spark, PARTITIONED_WRITE_SETTINGS):
            super()._save(df.hint("rebalance", "bucket"), path)

    def _rows(
        self,
        version: _Version,
        partitions: PartitionSelection,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        df = self._scan(version, partitions)
        if keys_df is not None:
            join_keys = [key for key in self.keys if key in keys_df.columns]
            df = null_safe_join(
                df, keys_df.select(*join_keys).distinct(), join_keys, "semi"
            )
        if len(version.writes) > 1:
            df = last_per_key(df, self.keys, [*self.newest_by, _WRITE_ID_COLUMN])
        return df.selectExpr(*self.columns)


class SnapshotStore:
    """Sets of tables published atomically. Readers see only the latest complete snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = AtomicFolder(spark, path)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables, then atomically commit them as the current snapshot."""
        latest = self._folder.last_match("snapshot-*")
        next_number = int(latest.removeprefix("snapshot-")) + 1 if latest else 1
        with self._folder.adding(f"snapshot-{next_number:010}") as staging_path:
            writes = (
                partial(df.write.parquet, f"{staging_path}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.spark, *writes)

    def current(self) -> str:
        """Return the path of the current snapshot. Its tables are immutable."""
        latest = self._folder.last_match("snapshot-*")
        if latest is None:
            raise FileNotFoundError(
                f"No snapshot has been published in {self._folder.path}."
            )
        return f"{self._folder.path}/{latest}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.spark.read.parquet(f"{self.current()}/{name}")


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()
