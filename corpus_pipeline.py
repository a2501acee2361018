"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns. See each
stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import bpe, quality_classifier
from classpulse.llm.decontamination import drop_contaminated
from classpulse.llm.inputs import load
from classpulse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from classpulse.llm.pii import replace_personal_data
from classpulse.llm.queries import (
    MIN_QUALITY,
    WORD_TOKENIZER,
    train_quality_model,
    get_surrogate_key,
)
from classpulse.llm.vocabulary import resolve_tokenizer_path
from classpulse.session import Workspace, written


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * (max(map(len, docs.columns)) + 1)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Without labels, all documents pass."""
    score_column = _unused_column_name(docs)
    scored = quality_classifier.score(
        docs, train_quality_model(docs, sf_dir), score_column
    )
    return scored.filter(F.col(score_column) >= MIN_QUALITY).drop(score_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for modified documents."""
    pii_types_column = _unused_column_name(docs)
    anonymised = replace_personal_data(docs, get_surrogate_key(spark), pii_types_column)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(pii_types_column) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        anonymised = anonymised.withColumn("n_chars", n_chars)
    return anonymised.drop(pii_types_column)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and the SHA-256 hash of its decoded text."""
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_surrogates", anonymise),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        previous_outputs: list[DataFrame] = []
        for _, stage in cleaning_stages:
            docs = workspace.write(stage(spark, docs, sf_dir))
            workspace.drop(*previous_outputs)
            previous_outputs = [docs]
        return written(final_stage(spark, docs, sf_dir))
