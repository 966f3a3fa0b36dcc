"""Reports on neighbourhood names that are unmatched across sources or are spelling variants.

Both reports take the output of `market.area_totals`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.places import AREA_KEY
from rentlake.operators.components import connected_components
from rentlake.operators.spelling import build_one_edit_edges
from rentlake.storage.scratch import materialize


def unmatched_areas(area_totals: DataFrame) -> DataFrame:
    """Return areas dropped by the yield tables' inner joins, flagging names that match in another borough."""
    name_window = Window.partitionBy("neighborhood")
    has_name = F.col("neighborhood").isNotNull()
    source_structs = [
        F.struct(
            F.lit(source).alias("source"),
            F.col(count_column).alias("row_count"),
            (has_name & (F.col(other_count_column) > 0)).alias("matched"),
            (has_name & (F.sum(other_count_column).over(name_window) > 0)).alias(
                "name_in_other_borough"
            ),
        )
        for source, count_column, other_count_column in (
            ("listings", "listing_count", "sales_count"),
            ("property_sales", "sales_count", "listing_count"),
        )
    ]
    return (
        area_totals.withColumn("sides", F.array(*source_structs))
        .select(*AREA_KEY, F.inline("sides"))
        .filter((F.col("row_count") > 0) & ~F.col("matched"))
        .select(
            "source",
            "borough_name",
            F.col("neighborhood").alias("neighbourhood"),
            "row_count",
            "name_in_other_borough",
        )
    )


def spelling_groups(area_totals: DataFrame) -> DataFrame:
    """Map each named area to the most frequent spelling in its connected component of single-edit variants."""
    areas = materialize(
        area_totals.filter(F.col("neighborhood") != "").select(
            F.monotonically_increasing_id().alias("node"),
            "borough_name",
            F.col("neighborhood").alias("neighbourhood"),
            (F.col("listing_count") + F.col("sales_count")).alias("row_count"),
        )
    )
    components = connected_components(
        build_one_edit_edges(areas, ["borough_name"], "neighbourhood", "node")
    )
    members = materialize(
        areas.join(components, "node", "left").withColumn(
            "group", F.coalesce("component", "node")
        )
    )
    groups = members.groupBy("group").agg(
        F.min_by("neighbourhood", F.struct(-F.col("row_count"), "neighbourhood")).alias(
            "canonical_name"
        ),
        F.count("*").alias("group_size"),
    )
    return members.join(groups, "group").drop("group", "component", "node")
