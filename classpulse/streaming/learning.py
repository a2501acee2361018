"""Streaming job that processes raw learning activity."""

from pyspark.sql import SparkSession

from classpulse import schemas
from classpulse.operators import learning, messages
from classpulse.operators.frames import with_reusable_shuffle
from classpulse.operators.results import to_insights, encode
from classpulse.rules import LEARNING_RULES, LearningRules
from classpulse.sources.topics import Topic
from classpulse.streaming.job import Source, StreamJob, StreamSettings


def learning_job(
    spark: SparkSession,
    source: Source,
    sink: Topic,
    quarantine: str,
    settings: StreamSettings,
    rules: LearningRules = LEARNING_RULES,
) -> StreamJob:
    """Build a job that turns raw activity into JSON learning summaries and low-engagement alerts."""
    job = StreamJob(spark, settings)
    raw = job.read(source)
    events = with_reusable_shuffle(messages.parse_activity_events(raw), "seq")
    events = job.watermarked(
        events, "ts", rules.summary_seconds, rules.alert_slide_seconds
    )
    results = job.released(learning.compute_learning_insights(events, rules))
    encoded = encode(to_insights(results), schemas.LEARNING_TYPES)
    job.each_batch(
        "results", encoded, lambda batch_df, batch: sink.publish(batch_df, str(batch))
    )
    job.append_to("quarantine", messages.find_malformed_activity(raw), quarantine)
    return job
