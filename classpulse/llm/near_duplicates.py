"""Near-duplicate document detection using MinHash LSH and odd sketches.

1. Deduplicate documents with identical word shingle sets, keeping one representative per set.
2. Select representatives that share an LSH band of their MinHash signatures as candidates.
3. Filter candidates with odd sketches (Mitzenmacher, Pagh and Pham, 2014). Each MinHash value
   flips one bit of a small bitmap, so shared values cancel in the XOR of two bitmaps, and its
   popcount gives an accurate estimate of high similarities. Buckets shuffle a 64-byte sketch per
   document instead of its text.
4. Join each candidate cluster to its texts once and verify edges with exact Jaccard similarity.
5. Compute the duplicate groups as the connected components of the verified edges.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    slices,
    to_utf8_buffer,
    compute_window_hashes,
)
from classpulse.llm.components import connected_components
from classpulse.llm.frames import (
    NarrowWorkspace,
    broadcast_if_small,
    select_id_and_text,
    skew_safe_left_join,
)
from classpulse.llm.linking import PairTest, find_spanning_edges
from classpulse.operators.frames import last_per_key
from classpulse.session import Workspace, written

SKETCH_BITS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With 32 bands of 5 rows, LSH misses a pair at exactly 80% similarity with probability 3e-6, and
    more similar pairs far less often. `block_rows` and `block_bytes` limit the size of the blocks
    that a task compares.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    block_rows: int = 1024
    block_bytes: int = 2 << 20

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.band_rows

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity to verify: five standard errors below the threshold."""
        threshold = self.min_percent / 100
        minhash_variance = threshold * (1 - threshold) / self.samples
        load = 8 * self.samples * (1 - threshold) / SKETCH_BITS
        sketch_variance = (
            SKETCH_BITS * (math.exp(load) - 1 - load) / (16 * self.samples**2)
        )
        return threshold - 5 * math.sqrt(minhash_variance + sketch_variance)


def _build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with offsets."""
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles, offsets = compute_window_hashes(
        padded, lengths_to_offsets(words.counts + padding), width
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return shingles[first_indices[:-1]], np.searchsorted(first_indices, offsets)


def _compute_minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one MinHash signature per set, rehashing each minimum with its permutation's seed."""
    seeds = mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * HASH_MULTIPLIER)
    elements = shingles.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, starts)
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    return mix64(np.stack(min_hashes, axis=1) + seeds)


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build one bitmap per signature, setting each bit that an odd number of values map to."""
    bit_indices = (signatures % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parity = np.zeros(SKETCH_BITS * len(signatures), np.uint8)
    np.add.at(parity, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parity & 1).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def estimate_jaccard(left: np.ndarray, right: np.ndarray, num_perm: int) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair from the popcount of its sketches' XOR."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=1)
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * num_perm) * np.log(parity_bias)


def compute_fingerprints(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Compute each text's shingle count, shingle set digest, LSH band keys and odd sketch.

    The digest, band keys and sketch are null for texts without shingles.
    """
    shingles, offsets = _build_shingle_sets(
        Words.of(batch["text"]).lower(), config.shingle_words
    )
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    signatures = _compute_minhash_signatures(shingles, starts, config.samples)
    bands = signatures.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
    digests = np.stack(
        [np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))], 1
    )
    row_offsets = np.arange(len(starts) + 1)
    row_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": to_binary_array(digests.ravel(), 16 * row_offsets).take(
                row_indices
            ),
            "bands": pa.ListArray.from_arrays(config.bands * row_offsets, bands).take(
                row_indices
            ),
            "sketch": to_binary_array(
                build_odd_sketches(signatures).ravel(), SKETCH_BITS // 8 * row_offsets
            ).take(row_indices),
        }
    )


def _make_sketch_test(config: SimilarityConfig) -> PairTest:
    def build_predicate(batch: pa.RecordBatch, _: np.ndarray):
        sketches = (
            to_utf8_buffer(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
        )
        return lambda left, right: (
            estimate_jaccard(sketches[left], sketches[right], config.samples)
            >= config.min_estimate
        )

    return build_predicate


def _make_exact_jaccard_test(config: SimilarityConfig) -> PairTest:
    """Build a pair test for exact Jaccard similarity, using bitsets over each tile's shingles."""

    def build_predicate(batch: pa.RecordBatch, tiles: np.ndarray):
        sketch_predicate = _make_sketch_test(config)(batch, tiles)
        texts = batch["text"].cast(pa.large_binary())
        vocab_by_tile: dict[int, dict[bytes, int]] = defaultdict(dict)
        bitset_cache: dict[int, int] = {}

        def get_bitset(row: int) -> int:
            if row not in bitset_cache:
                words = texts[row].as_py().lower().split()
                vocab = vocab_by_tile[tiles[row]]
                shifted = (
                    words[n:] for n in range(min(config.shingle_words, len(words)))
                )
                shingle_ids = [
                    vocab.setdefault(b" ".join(s), len(vocab)) for s in zip(*shifted)
                ]
                bits = np.zeros(len(vocab), bool)
                bits[shingle_ids] = True
                bitset_cache[row] = int.from_bytes(
                    np.packbits(bits, bitorder="little"), "little"
                )
            return bitset_cache[row]

        def meets_threshold(a: int, b: int) -> bool:
            return 100 * (a & b).bit_count() >= config.min_percent * (a | b).bit_count()

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = sketch_predicate(left, right)
            pairs = zip(left[is_match].tolist(), right[is_match].tolist())
            is_match[is_match.copy()] = [
                meets_threshold(get_bitset(a), get_bitset(b)) for a, b in pairs
            ]
            return is_match

        return verify_pairs

    return build_predicate


def _find_candidate_clusters(
    representatives: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Cluster representatives that share an LSH bucket and pass the sketch test.

    In the result, `group` is the cluster id and `centrality` is the total size of a row's shared
    buckets.
    """
    band_keys = representatives.select("id", F.explode("bands").alias("group"))
    shared_buckets = workspace.write(
        band_keys.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    doc_buckets = (
        skew_safe_left_join(band_keys, shared_buckets, ["group"], "id")
        .filter("size > 1")
        .groupBy("id")
        .agg(F.collect_set("group").alias("groups"), F.sum("size").alias("centrality"))
    )
    with_sketches = doc_buckets.join(
        representatives.select("id", "version", "sketch"), "id"
    )
    candidates = workspace.write(last_per_key(with_sketches, ["id"], ["version"]))
    members = candidates.select(
        F.explode("groups").alias("group"),
        "id",
        "centrality",
        F.lit(1 / config.block_rows).alias("load"),
        "sketch",
    )
    edges = find_spanning_edges(
        members, ["sketch"], _make_sketch_test(config), workspace
    )
    clusters = connected_components(edges, workspace).toDF("id", "group")
    roots = clusters.select(F.col("group").alias("id"), "group").distinct()
    return workspace.write(clusters.union(roots).join(candidates.drop("groups"), "id"))


def _get_cluster_members(
    docs: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    block_fraction = F.greatest(
        F.octet_length("text") / config.block_bytes, F.lit(1 / config.block_rows)
    )
    return (
        docs.withColumnRenamed("doc_id", "id")
        .join(broadcast_if_small(clusters), ["id", "version"])
        .dropDuplicates(["id", "version"])
        .withColumn("load", F.least(block_fraction, F.lit(0.5)))
    )


def _with_representative(fingerprints: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `id`, the minimum doc_id among documents with the same shingle set."""
    duplicate_digests = workspace.write(
        fingerprints.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    representative = F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id"))
    return skew_safe_left_join(
        fingerprints, duplicate_digests, ["digest"], "doc_id"
    ).withColumn("id", representative)


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row with doc_id, n_shingles, component_id (the minimum id in its
    connected component) and kept.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    shorter than the shingle width forms a single shingle. Null, empty and blank texts have no
    shingles and match nothing. The similarity threshold is inclusive.

    Rows with a null id match nothing and are kept with a null component_id. Duplicate rows get
    the same result. If different texts share an id, only the one with the greatest hash is checked
    for near duplicates; the others are grouped only with exact duplicates. Empty input produces
    empty output.
    """
    docs = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 19):
            yield compute_fingerprints(batch, config).append_column(
                "version", batch["version"]
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary, "
        "version long"
    )
    spark = docs.sparkSession
    component_id = F.coalesce("root", "id")
    with Workspace(spark) as workspace:
        fingerprints = workspace.write(docs.mapInArrow(fingerprint_batches, schema))
        with NarrowWorkspace(spark, fingerprints.count()) as narrow_workspace:
            with_representative = _with_representative(fingerprints, narrow_workspace)
            representatives = with_representative.filter(
                "id = doc_id AND n_shingles > 0"
            )
            clusters = _find_candidate_clusters(
                representatives, config, narrow_workspace
            )
            members = workspace.write(_get_cluster_members(docs, clusters, config))
            edges = find_spanning_edges(
                members,
                ["sketch", "text"],
                _make_exact_jaccard_test(config),
                narrow_workspace,
            )
            components = connected_components(edges, narrow_workspace).toDF(
                "id", "root"
            )
            return written(
                skew_safe_left_join(
                    with_representative, components, ["id"], "doc_id"
                ).select(
                    "doc_id",
                    "n_shingles",
                    component_id.alias("component_id"),
                    component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                )
            )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    duplicate_ids = written(
        find_duplicate_groups(docs, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("not kept or n_rows > 1")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_kept_ids.count():
        deduplicated = deduplicated.unionByName(
            docs.join(broadcast_if_small(repeated_kept_ids), "doc_id", "left_semi")
            .select(F.struct("*").alias("row"))
            .groupBy("row.doc_id")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
            .select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))
