"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary word and word-shape n-gram features. Each feature is scaled by
its log-count ratio between high- and low-quality texts, and a linear model with hinge loss is
fitted on the result by dual coordinate descent (Hsieh et al., 2008).

Spark selects and featurises a bounded sample of labelled rows for training, and scores the corpus
in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    Words,
    mix64,
    lengths_to_offsets,
    slices,
    compute_window_hashes,
)
from classpulse.llm.frames import select_id_and_text
from classpulse.session import Workspace

# Word n-grams hash into the lower half of the feature space, and shape n-grams into the upper half.
_HALF_BITS = 18
N_FEATURES = 2 << _HALF_BITS
_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 4)

# Ignore n-grams that appear in fewer training documents than this, to avoid overfitting.
_MIN_DOC_FREQUENCY = 3

# The log-odds assigned to a text that lies on the SVM margin.
_MARGIN_LOG_ODDS = 3.0

# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint32)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def _compute_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first, middle and last byte class, plus a flag for consecutive repeats."""
    is_repeat = np.zeros(len(hashes) + 1, np.uint32)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = 0
    shapes = is_repeat[:-1]
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) >> 1,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES.take(words.data[positions])
    return mix64(shapes.astype(np.uint64))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, flattened, and its (word, shape) counts."""
    words = Words.of(texts)
    hashes = words.hashes()
    segment_bounds = np.arange(2 * len(texts) + 1) << _HALF_BITS
    keys = []
    for segment, (tokens, widths) in enumerate(
        ((hashes, _WORD_GRAMS), (_compute_word_shapes(words, hashes), _SHAPE_GRAMS))
    ):
        for width in widths:
            ngrams, offsets = compute_window_hashes(tokens, words.offsets, width)
            features = (ngrams >> np.uint64(64 - _HALF_BITS)).view(np.int64)
            keys.append(
                features | np.repeat(segment_bounds[segment:-1:2], np.diff(offsets))
            )
    keys = np.concatenate(
        keys, dtype=np.min_scalar_type(segment_bounds[-1]), casting="unsafe"
    )
    keys.sort()
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    counts = np.diff(np.searchsorted(keys, segment_bounds.astype(keys.dtype)))
    return (keys & N_FEATURES - 1).astype(np.int32), counts.reshape(-1, 2)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with a bias and feature weights premultiplied by their log-count ratios."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for how likely each text is to be high quality."""
        features, counts = extract_ngram_features(texts)
        sums = np.add.reduceat(
            np.append(self.weights.take(features), 0), lengths_to_offsets(counts)[:-1]
        )
        normalised_sums = np.where(counts > 0, sums.reshape(-1, 2), 0) / np.sqrt(
            np.maximum(counts, 1)
        )
        return 0.5 + 0.5 * np.tanh(
            _MARGIN_LOG_ODDS / 2 * (normalised_sums.sum(axis=1) + self.bias)
        )


def log_count_ratios(
    feature_indices: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio of positive to negative examples."""
    pos_counts, neg_counts = np.zeros((2, N_FEATURES))
    for features, label in zip(feature_indices, labels):
        (pos_counts if label > 0 else neg_counts)[features] += 1
    is_frequent = pos_counts + neg_counts >= _MIN_DOC_FREQUENCY
    pos_counts = pos_counts[is_frequent] + 1
    neg_counts = neg_counts[is_frequent] + 1
    ratios = np.zeros(N_FEATURES)
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    feature_indices: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared L2 norm plus `cost` * hinge loss.

    Each step solves for one example's dual variable exactly. A shrinking heuristic skips examples
    well beyond the margin until the active set converges. Convergence is then confirmed with a
    pass over all examples.
    """
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = [0.0] * len(feature_indices)
    hessian_diag = [float(x @ x) + 1 for x in values]
    rng = np.random.default_rng(0)
    active = all_examples = list(range(len(feature_indices)))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            gradient = (
                labels[i] * (weights.take(feature_indices[i]) @ values[i] + bias) - 1
            )
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * labels[i], dual
                weights[feature_indices[i]] += step * values[i]
                bias = bias + step
                max_violation = max(max_violation, abs(gradient))
            if dual > 0 or gradient < tolerance:
                next_active.append(i)
        if max_violation < tolerance and active is all_examples:
            break
        active = all_examples if max_violation < tolerance else next_active
    return weights, float(bias)


def fit(
    feature_indices: list[np.ndarray], labels: np.ndarray, cost: float = 1.0
) -> QualityModel:
    """Fit a model on per-text feature indices, labelled 1 (high quality) or -1 (low quality)."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(N_FEATURES), float(labels[:1].sum()))
    ratios = log_count_ratios(feature_indices, labels)
    nonzero_indices, values = [], []
    for features in feature_indices:
        counts = np.bincount(features >> _HALF_BITS, minlength=2)
        nonzero_indices.append(features := features[ratios[features] != 0])
        values.append(
            (ratios[features] / np.sqrt(counts)[features >> _HALF_BITS]).astype("f4")
        )
    weights, bias = dual_coordinate_descent(nonzero_indices, values, labels, cost)
    return QualityModel(weights * ratios, bias)


def _limit_to_feature_budget(sample: DataFrame, max_features: int) -> DataFrame:
    """Keep rows in doc_id hash order until the cumulative feature count reaches `max_features`."""
    id_hash = F.xxhash64("doc_id")
    for cutoff_hash, feature_count in sorted(
        sample.select(id_hash, F.size("features")).collect()
    ):
        max_features -= feature_count
        if max_features <= 0:
            return sample.filter(id_hash <= cutoff_hash)
    return sample


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    cost: float = 1.0,
    max_features: int = 20_000_000,
) -> QualityModel:
    """Train on the documents that `labels` (doc_id, quality) marks as high (1) or low (0) quality.

    Samples at most `max_rows` documents by doc_id hash. Texts are never truncated, so long texts
    yield a smaller sample: sampling stops once it reaches `max_features` n-grams (4 bytes each).

    Null or invalid labels, null ids and ids with conflicting labels are excluded. If several rows
    share an id, the text that sorts first is used. With no labels every score is 0.5; with a
    single class, the model predicts that class for all texts.
    """
    docs = select_id_and_text(docs)
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = (
        docs.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, counts = extract_ngram_features(batch["text"])
            feature_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(counts.sum(axis=1)), features
            )
            yield batch.drop_columns("text").append_column("features", feature_lists)

    schema = "doc_id long, quality double, features array<int>"
    with Workspace(docs.sparkSession) as workspace:
        featurised = workspace.write(texts.mapInArrow(featurise, schema))
        table = _limit_to_feature_budget(featurised, max_features).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    feature_indices = [features.values.to_numpy() for features in table["features"]]
    return fit(
        [feature_indices[i] for i in order],
        2 * table["quality"].to_numpy()[order] - 1,
        cost,
    )


def score(
    docs: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 as `output_column`, overwriting any column of that name.

    The score depends only on the text, which is never truncated. Null and empty texts are scored
    from the bias alone. Duplicate rows and null ids are preserved, and empty input produces empty
    output.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    # Wrap the UDF in a generator to block predicate pushdown. Otherwise a filter on the score
    # would be pushed below this projection and evaluate the UDF twice for every text.
    return docs.withColumn(
        output_column,
        F.explode_outer(F.array(predict_quality(F.col("text").cast("string")))),
    )
