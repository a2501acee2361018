"""Find connected components within groups of any size, without materialising all pairs.

A task compares the rows of a tile, skips pairs that are already connected, and returns a spanning
forest. A small group is one tile. A large one is split into blocks, with the group's most central
row replicated to each as an anchor. In a group of duplicates, nearly all rows link to the anchor
in linear time. Only blocks of unanchored rows are then tiled against all blocks, so no link is
missed and no task holds more than two blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import (
    concat_ranges,
    find_run_offsets,
    slices,
    rebatch_by_group,
)
from classpulse.llm.frames import skew_safe_left_join
from classpulse.session import Workspace

# Takes a batch and each row's tile id; returns a predicate for which row index pairs are linked.
PairTest = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_TILE_KEYS = ("group", "low", "high")


def _first_row_indices(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same keys."""
    order = np.lexsort(keys)
    run_offsets = find_run_offsets(*(key[order] for key in keys))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[run_offsets[:-1]], np.diff(run_offsets))
    return first_indices


def _build_spanning_forest(
    batch: pa.RecordBatch, pair_test: PairTest
) -> pa.RecordBatch:
    """Build a spanning forest over each tile's labels. Step n pivots on row n of each active tile."""
    tile_offsets = find_run_offsets(*(batch[key].to_numpy() for key in _TILE_KEYS))
    tile_ids = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    labels = batch["label"].to_numpy()
    are_linked = pair_test(batch, tile_ids)
    components = initial_components = _first_row_indices(labels, tile_ids)
    pivots, ends = tile_offsets[:-1], tile_offsets[1:]
    while len(pivots):
        n_remaining = ends - pivots - 1
        left = np.repeat(pivots, n_remaining)
        right = concat_ranges(pivots + 1, n_remaining)
        is_disconnected = components[left] != components[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        if (link_mask := are_linked(left, right)).any():
            component_map = np.arange(len(components))
            component_map[components[right[link_mask]]] = components[left[link_mask]]
            components = component_map[components]
        is_active = np.isin(pivots, left)
        pivots = pivots[is_active] + 1
        ends = ends[is_active]
    roots = _first_row_indices(components)
    is_merged = (initial_components == np.arange(len(initial_components))) & (
        roots != initial_components
    )
    groups = batch["group"].filter(is_merged)
    return pa.record_batch(
        {"group": groups, "id": labels[is_merged], "to": labels[roots[is_merged]]}
    )


def _link_tiles(
    tiles_df: DataFrame,
    sort_priority: Column,
    payload_cols: list[str],
    pair_test: PairTest,
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(slices(batches, payload_cols[-1]), *_TILE_KEYS):
            yield _build_spanning_forest(batch, pair_test)

    return (
        tiles_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, sort_priority.desc(), "id")
        .select(*_TILE_KEYS, "label", *payload_cols)
        .mapInArrow(link_partition, "group long, id long, to long")
    )


def find_spanning_edges(
    members_df: DataFrame,
    payload_cols: list[str],
    pair_test: PairTest,
    workspace: Workspace,
) -> DataFrame:
    """Return edges (id, to) spanning exactly the components `pair_test` defines in each group.

    `members_df` is scanned several times. It must have group, id, centrality, load (the fraction
    of a block that the row occupies) and the `payload_cols` that `pair_test` reads, widest last.
    """
    group, member_id = F.col("group"), F.col("id")
    large_groups_df = workspace.write(
        members_df.groupBy(group)
        .agg(
            F.ceil(F.sum("load")).alias("blocks"),
            F.max(F.struct("centrality", "id"))["id"].alias("anchor"),
        )
        .filter("blocks > 1")
    )
    enriched_df = skew_safe_left_join(members_df, large_groups_df, ["group"], "id")

    def hash_to_block(block_count: Column) -> Column:
        return F.pmod(F.xxhash64(member_id), block_count)

    n_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = member_id.eqNullSafe(F.col("anchor"))
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    assigned_blocks = F.when(is_anchor, all_blocks).otherwise(
        F.array(hash_to_block(n_blocks))
    )
    intra_block_df = enriched_df.withColumn("low", F.explode(assigned_blocks))
    intra_block_df = intra_block_df.withColumns(
        {"high": F.col("low"), "label": member_id}
    )
    edges_df = workspace.write(
        _link_tiles(intra_block_df, is_anchor, payload_cols, pair_test)
    )
    if not large_groups_df.count():
        return edges_df.select("id", "to")

    labelled_df = (
        enriched_df.filter("blocks > 1")
        .join(edges_df, ["group", "id"], "left")
        .withColumn("label", F.coalesce("to", "id"))
    )
    is_unanchored = F.col("label") != F.col("anchor")
    unanchored_blocks_df = workspace.write(
        labelled_df.filter(is_unanchored)
        .groupBy(group)
        .agg(F.ceil(F.sum("load")).alias("stray_blocks"))
    )
    if not unanchored_blocks_df.count():
        return edges_df.select("id", "to")

    # Unanchored blocks are numbered first and pair with all others; the rest pair only with them.
    n_unanchored_blocks = F.col("stray_blocks")
    block_id = F.when(is_unanchored, hash_to_block(n_unanchored_blocks)).otherwise(
        n_unanchored_blocks + hash_to_block(n_blocks)
    )
    max_partner_id = (
        F.when(is_unanchored, n_unanchored_blocks + n_blocks).otherwise(
            n_unanchored_blocks
        )
        - 1
    )
    cross_block_df = (
        skew_safe_left_join(labelled_df, unanchored_blocks_df, ["group"], "id")
        .filter(n_unanchored_blocks.isNotNull())
        .withColumn(
            "partner",
            F.explode(F.array_remove(F.sequence(F.lit(0), max_partner_id), block_id)),
        )
        .withColumns(
            {
                "low": F.least(block_id, "partner"),
                "high": F.greatest(block_id, "partner"),
            }
        )
    )
    return workspace.write(
        edges_df.union(
            _link_tiles(cross_block_df, is_unanchored, payload_cols, pair_test)
        ).drop("group")
    )
