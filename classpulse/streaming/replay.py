"""Replay archived events in arrival order to measure how many a strict watermark drops."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.frames import union
from classpulse.operators.learning import activity_counts
from classpulse.rules import LEARNING_RULES, LearningRules
from classpulse.session import new_scratch_path
from classpulse.sources.datasets import Dataset
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import Table, overwrite_and_read
from classpulse.streaming.job import StreamSettings, window_job

log = logging.getLogger(__name__)


def _stage_batches(
    events: DataFrame, input_dir: AtomicFolder, deliveries: int
) -> list[str]:
    """Stage events partitioned by `seq` range, hidden from the stream, and return the directories."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = events.approxQuantile("seq", probabilities, 0.01)
    batch_index = sum(
        ((F.col("seq") > int(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    events.withColumn("delivery", batch_index).write.parquet(
        f"{input_dir.path}/_waiting", partitionBy="delivery"
    )
    partition_dirs = (f"_waiting/delivery={i}" for i in range(deliveries))
    return [
        partition_dir
        for partition_dir in partition_dirs
        if input_dir.has(partition_dir)
    ]


def count_in_arrival_order(
    events: DataFrame,
    output_path: str,
    report_path: str,
    lateness_seconds: int = 5,
    deliveries: int = 3,
    rules: LearningRules = LEARNING_RULES,
) -> None:
    """Count activity per learner and window by streaming archived events in batches.

    Closed windows are appended to the table at `output_path`. The table at `report_path` gets one
    row with the number of events received, counted and dropped as late.
    """
    spark = events.sparkSession
    scratch_path = new_scratch_path(spark, "replay")
    input_dir = AtomicFolder(spark, f"{scratch_path}/inbox")
    staged_dirs = _stage_batches(
        events.select("seq", "ts", "user_id"), input_dir, deliveries
    )
    source = Dataset(
        f"{input_dir.path}/arrived-*", {"ts": "timestamp", "user_id": "string"}
    )
    settings = StreamSettings(
        f"{scratch_path}/checkpoint", lateness_seconds, trigger_seconds=0
    )
    count_activity = partial(activity_counts, length=rules.summary_seconds)
    job = window_job(
        spark, source, output_path, settings, count_activity, rules.summary_seconds
    )
    with job.live() as queries:
        for batch_index, staged_dir in enumerate(staged_dirs):
            input_dir.rename(staged_dir, f"arrived-{batch_index}")
            queries["windows"].processAllAvailable()
        job.end_input()
        queries["windows"].processAllAvailable()

    window_counts = Table(spark, output_path).read().select("events")
    report = union(events.select("user_id"), window_counts).selectExpr(
        "count(user_id) AS received",
        "coalesce(sum(events), 0) AS counted",
        "count(user_id) - coalesce(sum(events), 0) AS dropped_as_late",
    )
    log.info(
        "Replayed with %s s of lateness: %s",
        lateness_seconds,
        overwrite_and_read(report, report_path).first(),
    )
