"""Predefined corpus queries. Each takes a SparkSession and data directory and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm import bpe, language_id, quality_classifier
from classpulse.llm.decontamination import flag_contaminated
from classpulse.llm.html_extraction import extract_main_text
from classpulse.llm.inputs import load
from classpulse.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from classpulse.llm.pii import replace_personal_data
from classpulse.llm.quality_rules import BASE_COUNTS, apply_rules
from classpulse.llm.substring_dedup import remove_repeats
from classpulse.llm.token_counts import count_tokens
from classpulse.llm.vocabulary import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3
SURROGATE_SECRET_CONF = "spark.classpulse.llm.surrogateSecret"


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def train_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, holding out one of five folds."""
    labels = load(docs.sparkSession, data_dir, "labels")
    return quality_classifier.train(docs, labels.filter(_fold_id(5) != 0))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the surrogate secret. The default is public, allowing dictionary attacks on the PII."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "for trials only")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    token_ids_str = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text and replacement count."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = load(spark, data_dir, "documents")
    return quality_classifier.score(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def load_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web pages and extract their main text."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest matching item."""
    return flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with one of four folds held out."""
    docs = load(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    return language_id.identify_language(
        docs, language_id.fit_language_profiles(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at an 80% word-bigram similarity threshold."""
    return find_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results for its language and source."""
    return apply_rules(load(spark, data_dir, "documents")).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        F.array_join("reasons", ",").alias("reasons")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the remaining text."""
    single_spaced = F.regexp_replace("text", r"[\x09-\x0D]\s*|\x20\s+", " ")
    remaining_text = F.coalesce(F.trim(single_spaced), F.lit(""))
    return remove_repeats(load(spark, data_dir, "documents"), k=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )
