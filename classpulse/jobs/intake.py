"""Ingest activity requests and publish them as validated events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.messages import enrich_requests
from classpulse.schemas import ACTIVITY_REQUEST
from classpulse.session import cached
from classpulse.sources.tables import Table
from classpulse.sources.topics import FolderTopic, Topic

REJECTED_REQUEST_SCHEMA = {**ACTIVITY_REQUEST, "outcome": "string"}


def build_event_messages(enriched_requests: DataFrame) -> DataFrame:
    """Convert valid enriched requests to messages, preserving their order and receive time."""
    valid_requests = enriched_requests.filter("outcome = 'published'")
    return valid_requests.selectExpr("request_id AS seq", "received_at AS ts", "value")


def get_rejected_requests(enriched_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their outcome."""
    return enriched_requests.filter("outcome != 'published'").select(
        *REJECTED_REQUEST_SCHEMA
    )


def publish_activity(requests: DataFrame, sink: Topic, quarantine_path: str) -> None:
    """Publish valid requests as enriched events and append the rest to the quarantine table.

    File-based topics store request_id as seq, so a rerun skips requests that were already
    published. For Parquet, this check scans only the input's ID range. With a broker sink, a
    rerun publishes duplicates.
    """
    spark = requests.sparkSession
    quarantine_table = Table(spark, quarantine_path, REJECTED_REQUEST_SCHEMA)
    processed_ids = quarantine_table.read().select("request_id")
    if isinstance(sink, FolderTopic):
        processed_ids = processed_ids.union(sink.read(spark).select("seq"))
    if processed_ids.inputFiles():
        id_range = requests.selectExpr("min(request_id)", "max(request_id)").first()
        processed_ids = processed_ids.filter(
            F.col("request_id").between(*map(F.lit, id_range))
        )
    with cached(
        enrich_requests(requests.join(processed_ids, "request_id", "anti"))
    ) as enriched_requests:
        sink.publish(build_event_messages(enriched_requests))
        quarantine_table.append(get_rejected_requests(enriched_requests))
