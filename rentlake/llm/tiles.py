"""Pairwise comparison of rows within a group, using tiles of bounded size regardless of group size.

A large group is hash-partitioned into blocks, and a tile is a pair of blocks. Rows are compared locally in
the task that processes their tile, so the pairs are never materialized by a join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.columns import slice_batches
from rentlake.operators.components import connected_components
from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

# Takes a batch of tiles and returns a function that maps two arrays of row indices to a mask of linked pairs.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def assign_tiles(
    members: DataFrame, block_fraction: Column, is_settled: Column
) -> DataFrame:
    """Replicate (`group`, `node`) rows so each pair in a group shares a `tile`, unless both satisfy `is_settled`.

    `block_fraction` is the fraction of a block's capacity that a row uses. A group that fits in one block gets a
    single tile, and a group with only settled rows gets none. Rows with different `block` values share one tile.
    Rows in the same block share all of its tiles, and `at_home` is true in exactly one of them.
    """
    rows = members.withColumns({"share": block_fraction, "settled": is_settled})
    block_counts = materialize(
        rows.groupBy("group")
        .agg(
            F.sum(F.when(~F.col("settled"), F.col("share")).otherwise(0.0)).alias(
                "open"
            ),
            F.sum(F.when(F.col("settled"), F.col("share")).otherwise(0.0)).alias(
                "closed"
            ),
        )
        .filter("open > 1 OR closed > 0")
        .select("group", F.ceil("open").alias("open"), F.ceil("closed").alias("closed"))
    )
    n_active = F.coalesce("open", F.lit(1))
    n_settled = F.coalesce("closed", F.lit(0))
    n_blocks = n_active + n_settled
    row_hash = F.xxhash64("group", "node")
    block_id = F.when(
        F.col("settled"), n_active + F.pmod(row_hash, n_settled)
    ).otherwise(F.pmod(row_hash, n_active))
    partner_blocks = F.sequence(
        F.lit(0), F.when(F.col("settled"), n_active).otherwise(n_blocks) - 1
    )
    return (
        rows.join(block_counts, "group", "left")
        .filter(n_active > 0)
        .withColumn("partner", F.explode(partner_blocks))
        .filter((F.col("partner") != block_id) | (n_blocks == 1))
        .select(
            *members.columns,
            (
                F.least(block_id, "partner") * n_blocks
                + F.greatest(block_id, "partner")
            ).alias("tile"),
            block_id.alias("block"),
            (F.col("partner") == (block_id + 1) % n_blocks).alias("at_home"),
        )
    )


def map_tiles(
    tiled: DataFrame,
    work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `work` to batches of complete tiles, passing the tile start offsets followed by the batch length."""
    sorted_df = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return sorted_df.mapInArrow(partial(_map_complete_tiles, work), schema)


def find_linked_components(
    members: DataFrame, test: LinkPredicate, block_fraction: Column
) -> DataFrame:
    """Return each linked `node` with its connected `component`. Nodes link if they share a `group` and pass `test`.

    Tasks emit only a spanning forest of their components. Large groups are first linked between adjacent
    blocks. Rows already in a group's largest component need no further comparison with each other, so only
    the remaining rows are compared against all blocks, making the cost near-linear for well-connected groups.
    """
    members = materialize(members.withColumn("share", block_fraction))
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.ceil(F.sum("share")).alias("blocks"))
        .filter("blocks > 2")
    )
    # Replicate each row to the next block so that the blocks of a large group overlap in a ring.
    block_id = F.pmod(F.xxhash64("group", "node"), "blocks")
    ring_tiles = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.array(block_id, (block_id + 1) % F.col("blocks"))
    )
    find_edges = partial(
        map_tiles, work=partial(_find_spanning_links, test), schema="a bigint, b bigint"
    )
    edges = find_edges(
        members.join(large_groups, "group", "left").withColumn(
            "tile", F.explode(ring_tiles)
        )
    )
    components = materialize(connected_components(edges.distinct()))
    if large_groups.isEmpty():
        return components

    large_group_rows = members.join(large_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    large_group_rows = materialize(
        large_group_rows.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = large_group_rows.groupBy("group", "component").agg(
        F.count("*").alias("size")
    )
    largest_components = materialize(
        sizes.groupBy("group").agg(
            F.max(F.struct("size", "component"))["component"].alias("core")
        )
    )
    tiled = assign_tiles(
        large_group_rows.join(largest_components, "group"),
        F.col("share"),
        F.col("component") == F.col("core"),
    )
    return materialize(
        connected_components(find_edges(tiled).distinct().union(components))
    )


def _map_complete_tiles(
    work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in slice_batches(batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        groups = buffer["group"].to_numpy()
        tiles = buffer["tile"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1])]
        )
        if starts[-1]:
            yield work(buffer[: starts[-1]], starts)
            buffer = buffer[starts[-1] :]
    if buffer is not None:
        yield work(buffer, np.array([0, len(buffer)]))


def _find_spanning_links(
    test: LinkPredicate, rows: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    """Build a spanning forest with union-find, comparing a tile's not yet connected rows at increasing offsets."""
    are_linked = test(rows)
    id_col = "component" if "component" in rows.schema.names else "node"
    node_ids, node_idx = np.unique(rows[id_col].to_numpy(), return_inverse=True)
    root, tile_end = np.arange(len(node_ids)), np.repeat(starts[1:], np.diff(starts))
    left = np.arange(len(rows))
    for offset in range(1, np.diff(starts).max()):
        if offset.bit_count() == 1:
            # At power-of-two offsets, prune tiles that have merged into a single component.
            min_root, max_root = (
                ufunc.reduceat(root[node_idx], starts[:-1])
                for ufunc in (np.minimum, np.maximum)
            )
            tile_end[np.repeat(min_root == max_root, np.diff(starts))] = 0
        left = left[left + offset < tile_end[left]]
        if not len(left):
            break
        candidates = left[root[node_idx[left]] != root[node_idx[left + offset]]]
        linked = candidates[are_linked(candidates, candidates + offset)]
        a, b = node_idx[linked], node_idx[linked + offset]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch({"a": node_ids[root[non_roots]], "b": node_ids[non_roots]})
