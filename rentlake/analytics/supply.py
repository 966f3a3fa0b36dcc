"""Short-term rental supply analysis: host concentration, competitor prices and hotspots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import places
from rentlake.functions.arrays import array_mean
from rentlake.functions.places import (
    AREA_KEY,
    LISTING_COLUMN_MAP,
    has_valid_coordinates,
    with_listing_area,
)
from rentlake.operators.components import connected_components
from rentlake.operators.nearest import nearest_neighbors
from rentlake.storage.scratch import materialize

# Cell ids are encoded as row * _ROW_STRIDE + column, so they sort in (row, column) order.
_ROW_STRIDE = 2**32


def host_concentration(listings: DataFrame) -> DataFrame:
    """Compute the share of each area's listings held by its top host and by multi-listing hosts.

    Listings are pre-aggregated by area and host, so even a large agency has only one row per area downstream.
    """
    host_window = Window.partitionBy("host_id")
    listing_count = F.col("offers")
    return (
        with_listing_area(listings.dropna(subset=["host_id", "neighbourhood"]))
        .select(*AREA_KEY, "host_id", "id")
        .distinct()
        .groupBy(*AREA_KEY, "host_id")
        .agg(
            F.count("*").alias("offers"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .withColumn(
            "has_several",
            F.min("first_id").over(host_window) != F.max("last_id").over(host_window),
        )
        .groupBy(*AREA_KEY)
        .agg(
            F.sum(listing_count).alias("offer_count"),
            F.count("*").alias("host_count"),
            F.min_by("host_id", F.struct(-listing_count, "host_id")).alias(
                "top_host_id"
            ),
            (F.max(listing_count) / F.sum(listing_count)).alias("top_host_share"),
            (
                F.sum(F.when(F.col("has_several"), listing_count).otherwise(0))
                / F.sum(listing_count)
            ).alias("multi_host_share"),
        )
        .withColumnsRenamed(LISTING_COLUMN_MAP)
    )


def compute_competitor_prices(
    listings: DataFrame, num_competitors: int = 5
) -> DataFrame:
    """Compute the mean price of the nearest competitors for each listing with valid coordinates.

    Competitors are listings with the same room type and a different id.
    """
    (min_latitude, max_latitude), coordinates = (
        places.LATITUDE_RANGE,
        places.projected_coordinates(),
    )
    points = listings.filter(has_valid_coordinates()).withColumns(
        coordinates
        | {"kind": F.col("room_type"), "owner": F.col("id"), "value": F.col("price")}
    )
    return nearest_neighbors(
        points,
        num_competitors,
        (max_latitude - min_latitude) * places.METRES_PER_DEGREE_NORTH,
    ).select(
        F.col("owner").alias("id"),
        F.col("kind").alias("room_type"),
        F.col("value").cast("int").alias("price"),
        F.size("neighbors").alias("competitor_count"),
        array_mean(F.col("neighbors.value")).alias("competitor_price"),
        F.array_max("neighbors.metres").alias("farthest_metres"),
    )


def find_hotspots(listings: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Find connected components of grid cells whose listing count exceeds the mean over non-empty cells."""
    row, column = (
        F.floor(F.col(name).cast("double") * cells_per_degree)
        for name in ("latitude", "longitude")
    )
    cells = materialize(
        listings.filter(has_valid_coordinates())
        .groupBy(row.alias("cell_row"), column.alias("cell_column"))
        .agg(F.count("*").alias("listings"), F.sum("price").alias("price_total"))
        .withColumn("node", F.col("cell_row") * _ROW_STRIDE + F.col("cell_column"))
    )
    dense_cells = cells.filter(
        F.col("listings") > cells.agg(F.avg("listings")).scalar()
    )

    # Link each cell to the four of its eight neighbours with higher ids. A self-loop keeps isolated cells as hotspots.
    offsets = [0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"),
        F.explode(F.array(*(F.col("node") + offset for offset in offsets))).alias("b"),
    )
    components = connected_components(
        candidate_edges.join(
            dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
        )
    )
    return (
        dense_cells.join(components, "node")
        .groupBy("component")
        .agg(
            F.min("cell_row").cast("int").alias("cell_row"),
            F.min_by("cell_column", "node").cast("int").alias("cell_column"),
            F.count("*").alias("cell_count"),
            F.sum("listings").alias("listing_count"),
            (F.sum("price_total") / F.sum("listings")).alias("avg_rental_price"),
        )
        .drop("component")
    )
