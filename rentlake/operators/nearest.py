"""Exact k-nearest-neighbour self-join on planar coordinates, with no maximum search radius.

The plane is partitioned into grid cells, and only dense cells are subdivided. Consecutive cells on a
Z-order curve are packed into tiles with similar point counts. Each point first searches its own tile. This
gives an upper bound on the distance to its true neighbours and resolves all points except those near the tile
boundary. The remaining points search only the other tiles that have a cell within that bound. Points with
too few nearby neighbours expand their search radius iteratively.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

# A level-n cell is 2**n times as wide as a level-0 cell. Cells that aren't subdivided are 256 metres wide.
_NARROWEST_CELL_METRES, _WIDE_LEVEL = 4.0, 6
# Tiles are packed within blocks of 2**22 wide cells to bound the size of the window partitions.
_BLOCK_BITS = 22 + 2 * _WIDE_LEVEL
_FIRST_RADIUS_METRES, _WIDENING = 1024.0, 16

_CELL_KEYS = ["kind", "level", "cell_x", "cell_y"]
# Points with equal values in these columns have the same neighbours.
_QUERY_POINT_COLUMNS = ["kind", "x", "y", "owner"]
_POINT_COLUMNS = [*_QUERY_POINT_COLUMNS, "value"]
_TILE_KEYS = ["kind", "tile"]
_SEARCH_GROUP_KEYS = [*_TILE_KEYS, "slice"]
_NEIGHBOR_FIELDS = ["millimetres", "owner", "value", "metres"]
_NEIGHBORS_TYPE = (
    "array<struct<millimetres bigint, owner bigint, value bigint, metres double>>"
)
# Margin to include points that may tie once distances are rounded to millimetres.
_TOLERANCE_METRES = 0.002
_DENSE_CELL_THRESHOLD = 1_000
_MAX_DISTANCES_PER_CHUNK = 40_000


def nearest_neighbors(
    points: DataFrame, k: int, extent_metres: float, points_per_tile: int = 10_000
) -> DataFrame:
    """Return each point with `neighbors`: the `k` nearest points with the same `kind` and a different `owner`.

    The input needs `kind`, coordinates `x` and `y` from 0 to `extent_metres`, and integer `owner` and
    `value` columns. Only `kind` is nullable; a null yields no neighbours. Each neighbour has `owner`,
    `value` and `metres`. Neighbours are sorted by distance in `millimetres`, then by owner and value.
    """
    bigint_columns = (F.col(name).cast("bigint") for name in ("owner", "value"))
    points = materialize(
        points.select(
            "kind",
            "x",
            "y",
            *bigint_columns,
            F.monotonically_increasing_id().alias("salt"),
        )
    )
    wide_cell_points = _assign_cells(
        points.filter(F.col("kind").isNotNull()), F.lit(_WIDE_LEVEL)
    )
    wide_cells = materialize(wide_cell_points.groupBy(*_CELL_KEYS).count())
    dense_cells = materialize(_find_dense_cells(wide_cells, points_per_tile))
    cell_points = _assign_cells(
        wide_cell_points.join(dense_cells, _CELL_KEYS, "left"),
        F.coalesce("finer_level", "level"),
    )
    finer_cells = (
        cell_points.filter(F.col("finer_level").isNotNull())
        .groupBy(*_CELL_KEYS)
        .count()
    )
    cell_counts = wide_cells.filter(F.col("count") <= points_per_tile).union(
        finer_cells
    )
    cells = materialize(_assign_tiles(cell_counts, points_per_tile))
    tiled_points = cell_points.join(cells, _CELL_KEYS)
    candidates = materialize(
        _prune_colocated_points(tiled_points, k).select(
            *_POINT_COLUMNS, "tile", "slices"
        )
    )

    # Until k neighbours are found, the first argument is null and `least` ignores it.
    distance_bound = F.least(
        F.get("best", k - 1)["metres"] + _TOLERANCE_METRES, F.lit(extent_metres)
    )
    local_results = materialize(
        _search_tiles(
            tiled_points.select(*points.columns, "tile", "tile_end", "slices"),
            candidates,
            k,
        )
        .withColumnRenamed("neighbors", "best")
        .select(
            *_POINT_COLUMNS,
            "tile",
            "best",
            _is_radius_within_tile(distance_bound).alias("settled"),
        )
    )
    resolved_dfs = [
        points.filter(F.col("kind").isNull()).select(
            *_POINT_COLUMNS, F.array().cast(_NEIGHBORS_TYPE).alias("neighbors")
        ),
        local_results.filter("settled").select(*_POINT_COLUMNS, "best"),
    ]
    pending = materialize(local_results.filter(~F.col("settled")).drop("settled"))
    pending = pending.withColumn("neighbors", F.col("best"))
    radius = _FIRST_RADIUS_METRES
    merged_neighbors = F.coalesce(
        F.slice(F.sort_array(F.concat("neighbors", "further")), 1, k), "neighbors"
    )
    while not pending.isEmpty():
        tile_queries = _visits(
            pending.withColumn("reach", F.least(distance_bound, F.lit(radius))),
            cells,
            dense_cells,
            radius,
        )
        tile_candidates = candidates
        if radius > _FIRST_RADIUS_METRES:
            # The first iteration touches every tile. The isolated points that remain query only a few, so prune the rest.
            tile_queries = materialize(tile_queries)
            tile_candidates = candidates.join(
                materialize(tile_queries.select(*_TILE_KEYS).distinct()),
                _TILE_KEYS,
                "left_semi",
            )
        results_by_query = _search_tiles(tile_queries, tile_candidates, k).groupBy(
            *_QUERY_POINT_COLUMNS
        )
        cross_tile_results = results_by_query.agg(
            F.flatten(F.collect_list("neighbors")).alias("further")
        )
        results = materialize(
            pending.join(cross_tile_results, _QUERY_POINT_COLUMNS, "left")
            .withColumn("best", merged_neighbors)
            .drop("further")
        )
        resolved_dfs.append(
            results.filter(distance_bound <= radius).select(*_POINT_COLUMNS, "best")
        )
        pending = results.filter(distance_bound > radius)
        radius = radius * _WIDENING
    return reduce(DataFrame.union, resolved_dfs)


def _cell_index(position: Column) -> Column:
    return F.floor(position / (_NARROWEST_CELL_METRES * F.pow(2, "level")))


def _assign_cells(points: DataFrame, level: Column) -> DataFrame:
    return points.withColumn("level", level).withColumns(
        {f"cell_{axis}": _cell_index(F.col(axis)) for axis in "xy"}
    )


def _z_order_index(cell_x: Column, cell_y: Column) -> Column:
    """Return the Z-order index (Morton code) of a level-0 cell."""
    # Parsing binary digits as base 4 inserts a zero bit between them, so the two axes can be interleaved.
    spread_x, spread_y = (
        F.conv(F.bin(cell.cast("bigint")), 4, 10).cast("bigint")
        for cell in (cell_x, cell_y)
    )
    return 2 * spread_y + spread_x


def _find_dense_cells(wide_cells: DataFrame, points_per_tile: int) -> DataFrame:
    """Return cells exceeding `points_per_tile`, with the `finer_level` that splits them to roughly that size."""
    load_factor = F.col("count") / points_per_tile
    finer_level = F.greatest(
        F.col("level") - F.ceil(F.log(4.0, load_factor)), F.lit(0)
    ).cast("int")
    return wide_cells.filter(load_factor > 1).select(
        *_CELL_KEYS, finer_level.alias("finer_level")
    )


def _assign_tiles(cell_counts: DataFrame, points_per_tile: int) -> DataFrame:
    """Assign each non-empty cell a `tile` and `slices`, the number of salt buckets for the tile's query points.

    The Z-order range [`tile`, `tile_end`) contains no cell from another tile of the same kind.
    """
    cell_origin = (F.col(f"cell_{axis}") * F.pow(2, "level") for axis in "xy")
    z_order_window = Window.partitionBy("kind", "block").orderBy("z")
    tile_window = Window.partitionBy("kind", "block", "stretch")
    block_start, block_end = (
        F.shiftleft(F.col("block") + offset, _BLOCK_BITS) for offset in (0, 1)
    )
    cell_end = F.col("z") + F.pow(4, "level").cast("bigint")
    return (
        cell_counts.withColumn("z", _z_order_index(*cell_origin))
        .withColumn("block", F.shiftright("z", _BLOCK_BITS))
        .withColumns(
            {
                "stretch": F.floor(
                    (F.sum("count").over(z_order_window) - F.col("count"))
                    / points_per_tile
                ),
                "previous_end": F.coalesce(
                    F.lag(cell_end).over(z_order_window), block_start
                ),
                "next_start": F.coalesce(F.lead("z").over(z_order_window), block_end),
            }
        )
        .select(
            *_CELL_KEYS,
            "count",
            F.min("previous_end").over(tile_window).alias("tile"),
            F.max("next_start").over(tile_window).alias("tile_end"),
            F.ceil(F.sum("count").over(tile_window) / (2 * points_per_tile)).alias(
                "slices"
            ),
        )
    )


def _is_radius_within_tile(search_radius: Column) -> Column:
    """Check whether everything within `search_radius` of a point falls in its own tile's Z-order range.

    The Z-order index is monotonic in each coordinate, so checking the bounding box's min and max corners is enough.
    """

    def get_corner_index(sign: int) -> Column:
        positions = (
            F.greatest(F.col(axis) + sign * search_radius, F.lit(0.0)) for axis in "xy"
        )
        return _z_order_index(
            *(F.floor(position / _NARROWEST_CELL_METRES) for position in positions)
        )

    return (get_corner_index(-1) >= F.col("tile")) & (
        get_corner_index(1) < F.col("tile_end")
    )


def _prune_colocated_points(tiled_points: DataFrame, k: int) -> DataFrame:
    """Drop co-located points that can never be selected as a neighbour.

    At each location, the first 2k points with at most k per owner are enough to answer any query.
    Pruning costs two shuffles, so it is applied only to dense cells.
    """
    location_keys = ["kind", "x", "y"]
    is_dense = F.col("count") > _DENSE_CELL_THRESHOLD
    pruned_points = (
        tiled_points.filter(is_dense)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*location_keys, "owner").orderBy("value")
            ),
        )
        .filter(F.col("place") <= k)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*location_keys).orderBy("owner", "value")
            ),
        )
        .filter(F.col("place") <= 2 * k)
    )
    return tiled_points.filter(~is_dense).unionByName(pruned_points.drop("place"))


def _visits(
    pending: DataFrame, cells: DataFrame, crowded: DataFrame, radius: float
) -> DataFrame:
    """Pair each distinct query point with the other tiles that have a cell within its `reach` (at most `radius`).

    Tiles are looked up at the grid level where a few cells cover `reach`, but never finer than the existing
    cells there. Points with a large `reach` fan out to many tiles, so they are deduplicated first.
    """
    max_level = math.ceil(math.log2(2 * radius / _NARROWEST_CELL_METRES))
    ancestor_indices = {
        name: F.floor(F.col(name) / F.pow(2, F.col("above") - F.col("level")))
        for name in ("cell_x", "cell_y")
    }
    tiles_by_level = (
        cells.withColumn("above", F.explode(F.sequence("level", F.lit(max_level))))
        .withColumns(ancestor_indices | {"level": F.col("above")})
        .select(*_CELL_KEYS, "tile", "slices")
        .distinct()
    )

    def get_cell_bounds(axis: str) -> list[Column]:
        return [_cell_index(F.col(axis) + sign * F.col("reach")) for sign in (-1, 1)]

    def explode_subcells(axis: str) -> Column:
        (first, last), start = get_cell_bounds(axis), F.col(f"cell_{axis}") * F.col(
            "parts"
        )
        return F.explode(
            F.sequence(
                F.greatest(first, start), F.least(last, start + F.col("parts") - 1)
            )
        )

    covering_level = F.ceil(
        F.log2(F.greatest(2 * F.col("reach") / _NARROWEST_CELL_METRES, F.lit(1.0)))
    )
    covering_level = (
        F.least(covering_level, F.lit(max_level)).cast("int").alias("fitting")
    )
    queries = pending.select(
        *_QUERY_POINT_COLUMNS, F.col("tile").alias("home"), "reach", covering_level
    )
    has_large_radius = F.col("fitting") > _WIDE_LEVEL + 1
    lookup_level = F.greatest("fitting", F.coalesce("finer_level", "level"))
    return (
        queries.filter(~has_large_radius)
        .union(queries.filter(has_large_radius).distinct())
        .withColumn("level", F.greatest("fitting", F.lit(_WIDE_LEVEL)))
        .withColumn("cell_x", F.explode(F.sequence(*get_cell_bounds("x"))))
        .withColumn("cell_y", F.explode(F.sequence(*get_cell_bounds("y"))))
        .join(crowded, _CELL_KEYS, "left")
        .withColumns(
            {
                "parts": F.pow(2, F.col("level") - lookup_level).cast("bigint"),
                "level": lookup_level,
            }
        )
        .withColumn("cell_x", explode_subcells("x"))
        .withColumn("cell_y", explode_subcells("y"))
        .join(tiles_by_level, _CELL_KEYS)
        .filter(F.col("tile") != F.col("home"))
        .select(*_QUERY_POINT_COLUMNS, "tile", "slices")
        .distinct()
        .withColumn("salt", F.xxhash64(*_QUERY_POINT_COLUMNS))
    )


def _search_tiles(seekers: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Add `neighbors` to each query point in `seekers`, searching only the candidates in that row's `tile`."""
    passthrough_df = seekers.drop("salt", "slices")
    columns = passthrough_df.columns
    schema = passthrough_df.withColumn(
        "neighbors", F.lit(None).cast(_NEIGHBORS_TYPE)
    ).schema

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return query_table.select(columns).append_column(
            "neighbors", _find_neighbors(query_table, candidate_table, k)
        )

    salted_queries = seekers.select(
        *columns, F.pmod(F.xxhash64("salt"), F.col("slices")).alias("slice")
    )
    exploded_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias(
        "slice"
    )
    replicated_candidates = candidates.select(*_POINT_COLUMNS, "tile", exploded_slices)
    return (
        salted_queries.groupBy(*_SEARCH_GROUP_KEYS)
        .cogroup(replicated_candidates.groupBy(*_SEARCH_GROUP_KEYS))
        .applyInArrow(search, schema)
    )


def _find_neighbors(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.ListArray:
    candidate_table = candidate_table.sort_by(
        [("owner", "ascending"), ("value", "ascending")]
    )
    query_xy, candidate_xy = (
        np.stack([table["x"].to_numpy(), table["y"].to_numpy()])
        for table in (query_table, candidate_table)
    )
    owners = candidate_table["owner"].to_numpy()
    values = candidate_table["value"].to_numpy()
    query_idx, candidate_idx = _find_nearest_pairs(
        query_xy, query_table["owner"].to_numpy(), candidate_xy, owners, k
    )

    metres = np.sqrt(
        ((query_xy[:, query_idx] - candidate_xy[:, candidate_idx]) ** 2).sum(axis=0)
    )
    millimetres = (metres * 1000 + 0.5).astype(np.int64)
    order = np.lexsort((millimetres * len(owners) + candidate_idx, query_idx))
    counts = np.bincount(query_idx, minlength=len(query_table))
    top_k_idx = order[
        np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) < k
    ]

    fields = [
        millimetres[top_k_idx],
        owners[candidate_idx[top_k_idx]],
        values[candidate_idx[top_k_idx]],
        metres[top_k_idx],
    ]
    offsets = np.concatenate([[0], np.minimum(counts, k).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _NEIGHBOR_FIELDS)
    )


def _find_nearest_pairs(
    query_xy: np.ndarray,
    query_owners: np.ndarray,
    candidate_xy: np.ndarray,
    candidate_owners: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return (query, candidate) index pairs for each query's k nearest candidates, plus possible ties with the kth.

    Query points are repeatedly split in half, and the candidates are pruned for each half.
    """
    pairs = [np.empty((2, 0), np.int64)]
    stack = (
        [(np.arange(len(query_owners)), np.arange(len(candidate_owners)))]
        if len(query_owners) and len(candidate_owners)
        else []
    )
    while stack:
        query_idx, candidate_idx = stack.pop()
        chunk_xy = query_xy.take(query_idx, axis=1)
        candidate_idx = candidate_idx[
            _candidate_mask(
                chunk_xy,
                candidate_xy.take(candidate_idx, axis=1),
                candidate_owners[candidate_idx],
                k,
            )
        ]
        if (
            len(query_idx) > 1
            and len(query_idx) * len(candidate_idx) > _MAX_DISTANCES_PER_CHUNK
        ):
            split_axis_coords = chunk_xy[np.ptp(chunk_xy, axis=1).argmax()]
            middle = len(query_idx) // 2
            query_idx = query_idx[np.argpartition(split_axis_coords, middle)]
            stack += [
                (query_idx[:middle], candidate_idx),
                (query_idx[middle:], candidate_idx),
            ]
            continue
        sq_distances = (chunk_xy[0, :, None] - candidate_xy[0, candidate_idx]) ** 2 + (
            chunk_xy[1, :, None] - candidate_xy[1, candidate_idx]
        ) ** 2
        sq_distances[
            query_owners[query_idx, None] == candidate_owners[candidate_idx]
        ] = np.inf
        kth = min(k, len(candidate_idx)) - 1
        sq_threshold = (
            np.sqrt(np.partition(sq_distances, kth)[:, kth]) + _TOLERANCE_METRES
        ) ** 2
        row, column = np.divmod(
            np.flatnonzero(sq_distances < sq_threshold[:, None]), len(candidate_idx)
        )
        pairs.append(np.stack([query_idx[row], candidate_idx[column]]))
    return np.concatenate(pairs, axis=1)


def _candidate_mask(
    query_xy: np.ndarray, candidate_xy: np.ndarray, candidate_owners: np.ndarray, k: int
) -> np.ndarray:
    """Flag candidates near the queries' bounding box, using a radius that covers k + 1 distinct owners for any query."""
    box_min = query_xy.min(axis=1, keepdims=True)
    box_max = query_xy.max(axis=1, keepdims=True)
    half_extent = (box_max - box_min) / 2
    offset = np.abs(candidate_xy - (box_max + box_min) / 2)
    sq_centre_distances = (offset**2).sum(axis=0)
    num_closest = k + 1
    while num_closest < len(candidate_owners):
        closest_idx = np.argpartition(sq_centre_distances, num_closest)[:num_closest]
        if len(set(candidate_owners[closest_idx].tolist())) > k:
            distance_bound = (
                math.sqrt(sq_centre_distances[closest_idx].max())
                + math.hypot(*half_extent.flat)
                + _TOLERANCE_METRES
            )
            return (np.maximum(offset - half_extent, 0) ** 2).sum(
                axis=0
            ) <= distance_bound**2
        num_closest *= 3
    return np.ones(len(candidate_owners), bool)
