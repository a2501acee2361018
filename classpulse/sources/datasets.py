"""Batch and streaming readers for Parquet datasets with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from classpulse.schemas import DATASETS, ColumnTypes, to_ddl
from classpulse.sources.files import AtomicFolder

# Parsing JSON costs far more than reading it, so datasets with these columns should use every core.
_JSON_COLUMNS = {"value", "body"}


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory. `batch_limit` caps the number of files per micro-batch."""

    path: str
    columns: ColumnTypes
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        return self._spread(self._scan(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and newly added files as a streaming DataFrame."""
        reader = spark.readStream.schema(to_ddl(self.columns))
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        return self._spread(
            reader.parquet(AtomicFolder(spark, self.path).readable_path())
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition raw JSON input only if its splits would use at most half of the cores."""
        if _JSON_COLUMNS.isdisjoint(self.columns):
            return df
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        num_splits = self._scan(spark).rdd.getNumPartitions()
        return df.repartition(num_cores) if 2 * num_splits <= num_cores else df


def get_dataset(data_dir: str, name: str) -> Dataset:
    """Return the standard input dataset stored at `<data_dir>/<name>.parquet`."""
    return Dataset(f"{data_dir}/{name}.parquet", DATASETS[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input dataset as a batch DataFrame."""
    return get_dataset(data_dir, name).read(spark)
