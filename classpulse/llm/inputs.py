"""Load the corpus tables, each stored as NAME.parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from classpulse.sources.files import AtomicFolder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
}

_SMALL_FILE_BYTES = range(1 << 21, 1 << 27)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table. If it is a single small file, repartition it to use all cores."""
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    if (
        len(df.inputFiles()) == 1
        and AtomicFolder(spark, path).size() in _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
