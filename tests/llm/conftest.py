import pyarrow.parquet as pq
import pytest

from classpulse.llm.frames import MAX_BROADCAST_ROWS
from classpulse.session import default_settings


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def at_scale(spark):
    """Simulate large-corpus query plans by disabling broadcasts and partition coalescing."""
    settings = {
        MAX_BROADCAST_ROWS: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_settings(spark, settings):
        yield
