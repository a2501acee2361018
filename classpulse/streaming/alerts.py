"""Streaming jobs that process stored mentor alerts.

Both jobs require insights in event-time order. Aggregating by created_at guarantees this: Spark
buffers rows in the state store and emits them once the watermark passes their timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions.times import interval_seconds
from classpulse.operators import cooldown
from classpulse.operators.alert_students import (
    extract_alerts_and_risks,
    match_alerts_to_students,
)
from classpulse.operators.frames import get_max_timestamp, union
from classpulse.operators.insights import RISK_LOOKBACK_SECONDS, filter_by_type
from classpulse.session import cached
from classpulse.sources.tables import Batch, KeyedTable, Table
from classpulse.streaming.job import Source, StreamJob, StreamSettings

_ALERT_SCHEMA = schemas.select_columns(
    schemas.INSIGHT,
    "insight_id",
    "created_at",
    "mentor_id",
    "section",
    "severity",
    "message",
)
_MATCH_SCHEMA = {
    "alert_id": "bigint",
    "user_id": "string",
    "mentor_id": "string",
    "section": "string",
    "risk_rows": "bigint",
    "lowest_score": "int",
}


def alert_cooldown_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: StreamSettings,
    wait_seconds: int = 300,
) -> StreamJob:
    """Build a job that appends rate-limited alerts to an outbox table.

    Each mentor and section gets one alert per `wait_seconds`, plus any escalations to critical.
    """
    job = StreamJob(spark, settings)
    last_sent = KeyedTable(
        spark,
        job.state_path("last_sent"),
        cooldown.LAST_SENT_SCHEMA,
        cooldown.GROUP_KEY_SCHEMA,
    )
    outbox = job.output_table(output, {**_ALERT_SCHEMA, "held_before": "bigint"})

    def process_batch(alerts: DataFrame, batch: Batch) -> None:
        previous_state = last_sent.lookup(alerts)
        with cached(cooldown.number_alerts(alerts)) as numbered_alerts:
            evaluated_alerts = cooldown.with_suppressed_count(
                numbered_alerts, previous_state, wait_seconds
            )
            with cached(evaluated_alerts):
                # Write the outbox first: a replay must evaluate alerts against the previous state.
                outbox.append(evaluated_alerts.filter("held_before IS NOT NULL"), batch)
                last_sent.upsert(
                    cooldown.update_last_sent(evaluated_alerts, previous_state), batch
                )

    insights = job.watermarked(job.read(source), "created_at")
    alerts = filter_by_type(insights, schemas.MENTOR_ALERT, "mentor_id")
    job.each_batch(
        "outbox",
        job.released(alerts.groupBy(*_ALERT_SCHEMA).count().drop("count")),
        process_batch,
    )
    return job


def alert_students_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: StreamSettings,
    lookback: int = RISK_LOOKBACK_SECONDS,
) -> StreamJob:
    """Build a job that joins each mentor alert to its section's recently at-risk students."""
    job = StreamJob(spark, settings)
    matches = job.output_table(output, _MATCH_SCHEMA)
    alerts_and_risks = job.released(
        extract_alerts_and_risks(job.watermarked(job.read(source), "created_at"))
    )
    recent_risks = Table(
        spark, job.state_path("recent_risks"), dict(alerts_and_risks.dtypes)
    )

    def process_batch(df: DataFrame, batch: Batch) -> None:
        within_lookback = F.col("created_at") + interval_seconds(
            lookback
        ) >= get_max_timestamp(df, "created_at")
        df = union(df, recent_risks.read())
        # Write the matches first: a replay must still see the risks from earlier batches.
        matches.append(match_alerts_to_students(df, lookback), batch)
        recent_risks.replace(df.filter(F.isnull("alert_id") & within_lookback), batch)

    job.each_batch("matches", alerts_and_risks, process_batch)
    return job
