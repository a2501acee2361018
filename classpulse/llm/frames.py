"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.session import Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Config key for the row limit on broadcasting narrow tables (a few numbers or short keys per row).
MAX_BROADCAST_ROWS = "spark.classpulse.llm.maxBroadcastRows"

_DOCS_PER_FILE = 100_000


class NarrowWorkspace(Workspace):
    """A workspace that repartitions narrow per-document tables to avoid small-file overhead."""

    def __init__(self, spark: SparkSession, n_docs: int):
        super().__init__(spark)
        self._files = n_docs // _DOCS_PER_FILE + 1

    def write(self, df: DataFrame) -> DataFrame:
        return super().write(df.repartition(self._files))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that every operator expects."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS, "500000"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised, narrow table if its row count is within the limit."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def skew_safe_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left-join a materialised lookup table with one row per key, handling key skew in `df`.

    A small lookup table is broadcast unless `may_broadcast` is false, which is intended for tables
    whose rows may be wide. Otherwise the join keys are salted by the `salt_by` column, and each
    lookup row is replicated only to the salts that occur for its key.
    """
    if may_broadcast and _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")
