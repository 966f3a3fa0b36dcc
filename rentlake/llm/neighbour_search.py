"""Vector comparison steps of cosine nearest-neighbour search: random projection leaves, local joins and recall audit.

The inputs are points: rows of `node`, `space`, `vector`, `crowd` (dense cluster ID) and `crowded` (membership flag).
Only points in the same space are compared. Links within a dense cluster are counted separately, so the search
never pairs its members. A point that isn't `crowded` is a singleton cluster.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.columns import slice_batches
from rentlake.llm.tiles import assign_tiles, map_tiles
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A candidate neighbour of `node`. `crowded` refers to `node`; `other_crowd` is null unless `other` is in a dense cluster.
CANDIDATE_SCHEMA = (
    "node bigint, other bigint, cosine double, crowded boolean, other_crowd bigint"
)

_POINT_COLUMNS = ["node", "space", "vector", "crowd", "crowded"]
_CODE_BITS = 62
_AUDIT_BLOCK_VALUES = 1 << 22
_AUDIT_ROWS_PER_BATCH = 1024


def half_angle_cosine(cosine: float) -> float:
    """Return the similarity to a shared centre that guarantees two vectors a similarity of at least `cosine`."""
    return math.sqrt((1 + cosine) / 2) + 1e-12


def find_leaf_candidates(
    points: DataFrame, trees: range, leaf_rows: int, neighbours: int, threshold: float
) -> DataFrame:
    """Return each point's nearest `neighbours` and all its links within its leaf of each random projection tree."""

    def select_leaf_candidates(leaf: pa.RecordBatch) -> pa.RecordBatch:
        return _build_candidate_batch(
            [_select_candidates(leaf, np.full(len(leaf), -1.0), neighbours, threshold)]
        )

    return _map_leaves(
        points, trees, leaf_rows, select_leaf_candidates, CANDIDATE_SCHEMA
    )


def find_dense_leaves(
    points: DataFrame,
    trees: range,
    leaf_rows: int,
    min_cluster_size: int,
    threshold: float,
) -> DataFrame:
    """Return `nodes` and mean `centre` of each leaf's largest near-duplicate group, if it reaches `min_cluster_size`."""

    def find_largest_cluster(leaf: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _unit_vectors(leaf)
        linked = unit_vectors @ unit_vectors.T >= threshold
        centroid = unit_vectors[linked[linked.sum(axis=1).argmax()]].sum(axis=0)
        centroid /= np.linalg.norm(centroid) or 1
        nodes = leaf["node"].to_numpy()[unit_vectors @ centroid >= threshold]
        return pa.record_batch({"nodes": [nodes], "centre": [centroid]})[
            : int(len(nodes) >= min_cluster_size)
        ]

    return _map_leaves(
        points,
        trees,
        leaf_rows,
        find_largest_cluster,
        "nodes array<bigint>, centre array<double>",
    )


def run_local_joins(tiled: DataFrame, neighbours: int, threshold: float) -> DataFrame:
    """Return each point's links within a tile and its nearest `neighbours` that meet the minimum cosine in `bar`."""

    def select_tile_candidates(
        batch: pa.RecordBatch, starts: np.ndarray
    ) -> pa.RecordBatch:
        min_cosines = batch["bar"].to_numpy()
        tiles = (
            (batch[start:end], min_cosines[start:end])
            for start, end in zip(starts, starts[1:])
        )
        return _build_candidate_batch(
            [
                _select_candidates(tile, cutoffs, neighbours, threshold)
                for tile, cutoffs in tiles
            ]
        )

    return map_tiles(tiled, select_tile_candidates, CANDIDATE_SCHEMA)


def count_fringe_links(
    members: DataFrame, block_rows: int, threshold: float
) -> DataFrame:
    """Count intra-cluster links with an endpoint that isn't `in_core`, exactly and without emitting each pair.

    Returns one row per `node` and tile in which it has links. `n_links` is the total `weight` of the opposite
    endpoints, and `other` is the smallest node that those links connect it to.
    """

    def summarise_tiles(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                _summarise_tile_links(batch[start:end], threshold)
                for start, end in zip(starts, starts[1:])
            ]
        )

    rows = members.select(
        F.col("crowd").alias("group"), "node", "vector", "weight", "in_core"
    )
    tiled = assign_tiles(rows, F.lit(1 / block_rows), F.col("in_core"))
    return map_tiles(
        tiled, summarise_tiles, "node bigint, other bigint, n_links bigint"
    )


def count_exact_links(
    points: DataFrame, is_probe: Column, block_rows: int, threshold: float
) -> DataFrame:
    """Count the `links` of each `node` matching `is_probe` by brute force, omitting nodes with no links.

    Each probe is compared with all points in its space, tile by tile. A block has about `block_rows` points,
    or fewer if it would otherwise hold more than four million values.
    """
    rows = points.select(
        F.col("space").alias("group"),
        "node",
        "vector",
        "crowd",
        is_probe.alias("probe"),
    )
    block_fraction = F.greatest(
        F.lit(1 / block_rows), F.size("vector") / _AUDIT_BLOCK_VALUES
    )

    def count_tile_links(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                _count_links(batch[start:end], threshold)
                for start, end in zip(starts, starts[1:])
            ]
        )

    counts = map_tiles(
        assign_tiles(rows, block_fraction, ~F.col("probe")),
        count_tile_links,
        "node bigint, links bigint",
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _unit_vectors(points: pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalised vectors of one space in double precision."""
    vectors = (
        points["vector"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(points), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _split_by(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), map(batch.take, np.split(order, starts[1:])))


def _select_candidates(
    points: pa.RecordBatch, min_cosines: np.ndarray, neighbours: int, threshold: float
) -> tuple[np.ndarray, ...]:
    nodes, cluster_ids, in_cluster = (
        points[name].to_numpy(False) for name in ("node", "crowd", "crowded")
    )
    unit_vectors = _unit_vectors(points)
    cosines = unit_vectors @ unit_vectors.T
    cosines[cluster_ids[:, None] == cluster_ids] = -np.inf
    kth = max(len(nodes) - neighbours, 0)
    cutoffs = np.minimum(
        np.maximum(np.partition(cosines, kth, axis=1)[:, kth], min_cosines), threshold
    )
    # A cluster member's neighbour list is already filled by its own cluster, so emit only its links.
    rows, columns = np.nonzero(
        cosines >= np.where(in_cluster, threshold, cutoffs)[:, None]
    )
    return (
        nodes[rows],
        nodes[columns],
        cosines[rows, columns],
        in_cluster[rows],
        cluster_ids[columns],
        in_cluster[columns],
    )


def _summarise_tile_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    names = ("node", "weight", "block", "at_home", "in_core")
    nodes, weights, blocks, in_home_tile, in_core = (
        tile[name].to_numpy(False) for name in names
    )
    unit_vectors = _unit_vectors(tile)
    counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    fringe = np.flatnonzero(~in_core)
    linked = (unit_vectors[fringe] @ unit_vectors.T >= threshold) & (
        (blocks[fringe, None] != blocks) | in_home_tile
    )
    linked[np.arange(len(fringe)), fringe] = False
    counts[fringe], counts[in_core] = (
        linked @ weights,
        weights[fringe] @ linked[:, in_core],
    )
    for row, link_mask in zip(fringe, linked):
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[root[link_mask]] = merge_mask[root[row]] = True
        root[merge_mask[root]] = merge_mask.argmax()
    return pa.record_batch(
        {"node": nodes, "other": nodes[root], "n_links": counts}
    ).filter(counts > 0)


def _build_candidate_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    *columns, cluster_ids, in_cluster = map(np.concatenate, zip(*parts))
    names = [field.split()[0] for field in CANDIDATE_SCHEMA.split(",")]
    return pa.record_batch([*columns, pa.array(cluster_ids, mask=~in_cluster)], names)


def _map_leaves(
    points: DataFrame,
    trees: range,
    leaf_rows: int,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sort points by their random hyperplane hash codes, split them into leaves and apply `work` to each leaf."""
    points = points.select(*_POINT_COLUMNS)
    hashed = points.mapInArrow(
        partial(_with_codes, trees),
        f"{points.schema.toDDL()}, tree bigint, code bigint",
    )
    sort_keys = ["space", "tree", "code", F.xxhash64("tree", "node")]
    ordered = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.mapInArrow(
        lambda batches: map(work, _split_into_leaves(leaf_rows, batches)), schema
    )


def _with_codes(
    trees: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bit_weights = 1 << np.arange(_CODE_BITS, dtype=np.int64)
    for batch in slice_batches(batches):
        for dim, points in _split_by(batch, batch["vector"].value_lengths().to_numpy()):
            unit_vectors = _unit_vectors(points)
            for tree in trees:
                codes = (
                    unit_vectors
                    @ np.random.default_rng(tree).normal(size=(dim, _CODE_BITS))
                    > 0
                ) @ bit_weights
                yield points.append_column(
                    "tree", pa.repeat(tree, len(points))
                ).append_column("code", pa.array(codes))


def _split_into_leaves(
    leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield leaves that end at a tree boundary or, once half full, where adjacent codes differ in the highest bit."""

    def take_first_leaf(rows: pa.RecordBatch) -> pa.RecordBatch:
        spaces, trees, codes = (
            rows[name][: leaf_rows + 1].to_numpy() for name in ("space", "tree", "code")
        )
        tree_row_count = int(((spaces == spaces[0]) & (trees == trees[0])).sum())
        if tree_row_count <= leaf_rows:
            return rows[:tree_row_count]
        return rows[
            : leaf_rows - int((codes[1:] ^ codes[:-1])[leaf_rows // 2 :][::-1].argmax())
        ]

    buffer = []
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if len(buffer) else batch
        while len(buffer) > leaf_rows:
            yield (leaf := take_first_leaf(buffer))
            buffer = buffer[len(leaf) :]
    while len(buffer):
        yield (leaf := take_first_leaf(buffer))
        buffer = buffer[len(leaf) :]


def _count_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    names = ("node", "crowd", "block", "at_home", "probe")
    nodes, cluster_ids, blocks, in_home_tile, is_probe = (
        tile[name].to_numpy(False) for name in names
    )
    unit_vectors = _unit_vectors(tile)
    link_counts = np.zeros(len(nodes), np.int64)
    for block in np.unique(blocks[is_probe]):
        in_block = blocks == block
        for probes, targets in product(
            _batch_row_indices(in_block & is_probe),
            _batch_row_indices(~in_block | in_home_tile),
        ):
            linked = unit_vectors[probes] @ unit_vectors[targets].T >= threshold
            link_counts[probes] += (
                linked & (cluster_ids[probes, None] != cluster_ids[targets])
            ).sum(axis=1)
    return pa.record_batch({"node": nodes, "links": link_counts}).filter(
        link_counts > 0
    )


def _batch_row_indices(mask: np.ndarray) -> list[np.ndarray]:
    """Return the row indices selected by `mask`, in batches small enough to compare at once."""
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _AUDIT_ROWS_PER_BATCH]
        for start in range(0, len(indices), _AUDIT_ROWS_PER_BATCH)
    ]
