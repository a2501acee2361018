"""Test that results are unchanged after partial shuffle output loss, simulating executor failure."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from classpulse.llm import queries
from classpulse.llm.inputs import load


@contextmanager
def losing_shuffle_output(spark):
    """Drop the first map output of each newly completed shuffle once; yield the affected IDs."""
    env = spark.sparkContext._jsc.sc().env()
    tracker = env.mapOutputTracker()
    block_manager_id = env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()

    def drop_map_outputs():
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    if status.get().numAvailableMapOutputs():
                        status.get().removeMapOutput(0, block_manager_id)
                        tracker.incrementEpoch()
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark"):
        load(spark, sample_dir, name).repartition(4).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.pii_surrogates,
        queries.quality_scores,
        queries.contamination,
        queries.languages,
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.repeated_passages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, query):
    expected = Counter(query(spark, corpus_dir).collect())
    with losing_shuffle_output(spark) as affected_ids:
        assert Counter(query(spark, corpus_dir).collect()) == expected
    assert affected_ids
