"""Streaming ingestion job for activity requests."""

from pyspark.sql import DataFrame, SparkSession

from classpulse.jobs.intake import (
    REJECTED_REQUEST_SCHEMA,
    build_event_messages,
    get_rejected_requests,
)
from classpulse.operators.messages import enrich_requests
from classpulse.sources.tables import Batch
from classpulse.sources.topics import Topic
from classpulse.streaming.job import Source, StreamJob, StreamSettings


def intake_job(
    spark: SparkSession,
    source: Source,
    sink: Topic,
    quarantine: str,
    settings: StreamSettings,
) -> StreamJob:
    """Build a job that publishes valid requests as enriched events and quarantines invalid ones."""
    job = StreamJob(spark, settings)
    quarantine_table = job.output_table(quarantine, REJECTED_REQUEST_SCHEMA)

    def process_batch(enriched_requests: DataFrame, batch: Batch) -> None:
        # Kafka can't detect replays, so the quarantine commit goes last and marks the batch done.
        if not quarantine_table.includes(batch):
            sink.publish(build_event_messages(enriched_requests), str(batch))
            quarantine_table.append(get_rejected_requests(enriched_requests), batch)

    job.each_batch("intake", enrich_requests(job.read(source)), process_batch)
    return job
