"""Market segments: k-means on standardised price, minimum stay, reviews and availability."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.storage.lakehouse import Lakehouse, Table

SEGMENTS = Table("models", "listing_segments")
FEATURES = ["price", "minimum_nights", "number_of_reviews", "availability_365"]

_LOG_FEATURES = {"price", "minimum_nights", "number_of_reviews"}
# Round fitted parameters so that floating-point summation order can't change results between runs.
_DECIMALS = 9


def fit(
    lake: Lakehouse, listings: DataFrame, num_segments: int = 6, seed: int = 1
) -> None:
    """Fit k-means and save one row per feature with its `mean`, standard `deviation` and `centres` coordinates."""
    count, means, stddevs = listings.agg(
        F.count("*"),
        *(
            F.array(
                *(
                    F.round(F.zeroifnull(agg_func(_feature(name))), _DECIMALS)
                    for name in FEATURES
                )
            )
            for agg_func in (F.avg, F.stddev_pop)
        ),
    ).first()

    centres = [[0.0] * len(FEATURES)]
    if count:
        points = _build_weighted_points(
            listings.select(*map(_standardize_feature, FEATURES, means, stddevs)).toDF(
                *FEATURES
            ),
            count,
        )
        # The block solver fails when there are fewer distinct points than segments. Tolerance is zero because,
        # after scaling, a single outlier can compress all other points to within any fixed tolerance.
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            maxIter=30,
            tol=0,
            solver="row",
        )
        centres = k_means.fit(points).clusterCenters()

    rows = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(means[index]).alias("mean"),
            F.lit(stddevs[index]).alias("deviation"),
            F.lit(
                [
                    round(float(centre[index]), _DECIMALS)
                    for centre in sorted(map(list, centres))
                ]
            ).alias("centres"),
        )
        for index, name in enumerate(FEATURES)
    )
    lake.publish(SEGMENTS, lake.spark.tvf.inline(F.array(*rows)))


def assign_segments(lake: Lakehouse, listings: DataFrame) -> DataFrame:
    """Assign each listing the `segment` of the nearest saved centre. Segments are numbered by ascending price."""
    model = lake.read(SEGMENTS).take(len(FEATURES))
    scaled_cols = {
        f"scaled_{row.feature}": _standardize_feature(
            row.feature, row.mean, row.deviation
        )
        for row in model
    }
    distances = [
        sum(
            (F.col(name) - coordinate) ** 2
            for name, coordinate in zip(scaled_cols, centre, strict=True)
        )
        for centre in zip(*(row.centres for row in model), strict=True)
    ]
    nearest_index = F.array_position(F.col("distances"), F.array_min("distances")) - 1
    return (
        listings.withColumns(scaled_cols)
        .withColumn("distances", F.array(*distances))
        .select(*listings.columns, nearest_index.cast("int").alias("segment"))
    )


def _build_weighted_points(scaled_df: DataFrame, row_count: int) -> DataFrame:
    """Return the distinct feature vectors, weighted by row count.

    Partitioning and row order depend only on the data, which makes seeded k-means initialisation reproducible.
    """
    return (
        scaled_df.groupBy(*FEATURES)
        .agg(F.count("*").alias("weight"))
        .repartition(math.ceil(math.sqrt(row_count) / 64), *FEATURES)
        .sortWithinPartitions(*FEATURES)
        .select(array_to_vector(F.array(*FEATURES)).alias("features"), "weight")
    )


def _feature(name: str) -> Column:
    return F.ln(name) if name in _LOG_FEATURES else F.col(name).cast("double")


def _standardize_feature(name: str, mean: float, deviation: float) -> Column:
    return (_feature(name) - mean) / deviation if deviation else F.lit(0.0)
