"""Grid-based neighbourhood classifier trained on the coordinates of labelled listings.

At each of several grid resolutions, a listing votes for its neighbourhood in its own cell and, with lower
weight, in the eight adjacent cells. The prediction is the top-voted label on the finest grid with votes
for that location. Model size is bounded by the geographic extent, not by the number of listings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.places import projected_coordinates
from rentlake.storage.lakehouse import Lakehouse, Table

NEIGHBORHOOD_MAP = Table("models", "neighborhood_map")

# Each size is a multiple of the smallest, and one cell of the largest size covers all plausible coordinates.
_CELL_METRES = [100, 400, 3_200, 256_000]
_CELL_KEY = ["cell_metres", "cell_x", "cell_y"]


def fit(lake: Lakehouse, train_df: DataFrame) -> None:
    """Fit the map on listings with coordinates and a `neighbourhood`, and save it."""
    votes = train_df.groupBy(*_grid_cell_columns(_CELL_METRES[0]), "neighbourhood").agg(
        F.count("*").alias("votes")
    )
    votes = votes.withColumn("cell_metres", F.explode(F.lit(_CELL_METRES)))
    for axis in ("cell_x", "cell_y"):
        cell_index = F.floor(F.col(axis) * _CELL_METRES[0] / F.col("cell_metres"))
        votes = votes.withColumn("step", F.explode(F.lit([-1, 0, 1]))).withColumns(
            {
                axis: cell_index + F.col("step"),
                "votes": F.col("votes") * (2 - F.abs("step")),
            }
        )
    cell_labels = (
        votes.groupBy(*_CELL_KEY, "neighbourhood")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_CELL_KEY)
        .agg(
            F.min_by("neighbourhood", F.struct(-F.col("votes"), "neighbourhood")).alias(
                "winner"
            )
        )
    )
    lake.publish(NEIGHBORHOOD_MAP, cell_labels)


def predict(lake: Lakehouse, listings: DataFrame) -> DataFrame:
    """Add `predicted_neighbourhood` to listings with coordinates, using the saved map."""
    cell_labels = lake.read(NEIGHBORHOOD_MAP)
    predictions = listings.withColumn(
        "predicted_neighbourhood", F.lit(None).cast("string")
    )
    for cell_metres in _CELL_METRES:
        predictions = (
            predictions.select("*", *_grid_cell_columns(cell_metres))
            .join(
                cell_labels.filter(F.col("cell_metres") == cell_metres),
                ["cell_x", "cell_y"],
                "left",
            )
            .select(
                *listings.columns,
                F.coalesce("predicted_neighbourhood", "winner").alias(
                    "predicted_neighbourhood"
                ),
            )
        )
    return predictions


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the fraction of listings whose neighbourhood was predicted correctly."""
    is_correct = F.col("predicted_neighbourhood").eqNullSafe(F.col("neighbourhood"))
    return predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _grid_cell_columns(cell_metres: int) -> list[Column]:
    return [
        F.floor(coord / cell_metres).alias(f"cell_{axis}")
        for axis, coord in projected_coordinates().items()
    ]
