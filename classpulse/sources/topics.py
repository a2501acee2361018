"""JSON message topics backed by Kafka or files.

Every topic is read with the schema (seq, ts, value): arrival order, record timestamp and JSON
payload. The shared interface lets the same job run against Kafka or file-based sources and sinks.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from classpulse.operators.frames import empty_frame, conform_to_schema
from classpulse.schemas import MESSAGE, to_ddl
from classpulse.sources.files import AtomicFolder

_MAX_KAFKA_PARTITIONS = 100_000

_METADATA_PREFIX_PATTERN = r'^\{"_seq":(-?\d+),"_ts":(-?\d+),?'
_LINES_PER_FILE = 50_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files that store each message with its seq and ts.

    `batch_limit` caps the number of files per micro-batch.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not AtomicFolder(spark, self.path).exists():
            return empty_frame(spark, MESSAGE)
        return self._load(spark.read.option("recursiveFileLookup", True), self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        folder = AtomicFolder(spark, self.path)
        folder.create()
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        return self._load(reader, folder.readable_path())

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish messages atomically, skipping the write if `idempotency_key` was already used."""
        folder = AtomicFolder(messages.sparkSession, self.path)
        idempotency_key = idempotency_key or uuid.uuid4().hex
        if not folder.has(idempotency_key):
            with folder.adding(idempotency_key) as staging_path:
                self._save(messages, staging_path)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.schema(to_ddl(MESSAGE)).parquet(path)

    def _save(self, messages: DataFrame, path: str) -> None:
        conform_to_schema(messages, MESSAGE).write.parquet(path)


class JsonLinesTopic(FolderTopic):
    """A topic backed by JSON Lines files, for consumers outside Spark.

    Published objects are prefixed with _seq and _ts (epoch microseconds) fields, which are stripped
    on read. Other lines use the file modification time as ts, and a hash of the file path plus the
    line number as seq. Numbering lines requires reading each file whole in one task, so external
    producers should limit files to a few tens of megabytes, as `publish` does.
    """

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        def build_metadata_expr(group: int) -> str:
            return f"try_cast(regexp_extract(line, r'{_METADATA_PREFIX_PATTERN}', {group}) AS bigint)"

        lines = reader.text(path, wholetext=True).selectExpr(
            "shiftleft(shiftrightunsigned(xxhash64(_metadata.file_path), 26), 24) AS first_seq",
            "_metadata.file_modification_time AS written_at",
            r"posexplode(split(value, '\r?\n')) AS (number, line)",
        )
        return lines.filter("line != ''").selectExpr(
            f"coalesce({build_metadata_expr(1)}, first_seq + number) AS seq",
            f"coalesce(timestamp_micros({build_metadata_expr(2)}), written_at) AS ts",
            f"regexp_replace(line, r'{_METADATA_PREFIX_PATTERN}', '{{') AS value",
        )

    def _save(self, messages: DataFrame, path: str) -> None:
        with_metadata_expr = r"""concat('{"_seq":', seq, ',"_ts":', unix_micros(ts),
                             IF(value RLIKE r'^\{\s*\}', '', ','), substring(value, 2))"""
        output_expr = (
            f"coalesce(IF(startswith(value, '{{'), {with_metadata_expr}, NULL), value)"
        )
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        single_line_expr = r"ltrim(replace(replace(value, '\r', ' '), '\n', ' '))"
        lines = (
            conform_to_schema(messages, MESSAGE)
            .withColumn("value", F.expr(single_line_expr))
            .selectExpr(output_expr)
        )
        lines.write.option("maxRecordsPerFile", _LINES_PER_FILE).text(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `batch_limit` caps the records per micro-batch, and `options` are passed to the connector.
    """

    servers: str
    name: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def connector_options(self, **options: str) -> dict[str, str]:
        """Merge `options` with the bootstrap servers. The topic's own options take precedence."""
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    def stream_options(self) -> dict[str, str]:
        """Return stream options that start at the latest offset unless a checkpoint exists."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return self.connector_options(
            subscribe=self.name, startingOffsets="latest", **rate_limit
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker."""
        options = self.connector_options(subscribe=self.name)
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive."""
        options = self.stream_options()
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish unkeyed values. Kafka can't detect replays, so `idempotency_key` is ignored."""
        options = self.connector_options(topic=self.name)
        messages.select("value").write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


@dataclass(frozen=True)
class ParsedTopic:
    """A topic wrapped with a parser so that jobs expecting typed rows can consume raw messages."""

    topic: Topic
    parse: Callable[[DataFrame], DataFrame]

    @property
    def batch_limit(self) -> int | None:
        """The micro-batch limit of the underlying topic."""
        return self.topic.batch_limit

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream valid messages as typed rows."""
        return self.parse(self.topic.stream(spark))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. seq is unique per topic and increases per partition."""
    return records.select(
        F.expr(f"`offset` * {_MAX_KAFKA_PARTITIONS} + `partition` AS seq"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string"),
    )


def topic_at(address: str, batch_limit: int | None = None) -> Topic:
    """Return a Kafka (kafka://SERVERS/NAME), JSON Lines (*.jsonl directory) or Parquet topic."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), batch_limit)
    if address.rstrip("/").endswith(".jsonl"):
        return JsonLinesTopic(address, batch_limit)
    return FolderTopic(address, batch_limit)
