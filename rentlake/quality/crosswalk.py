"""Map neighbourhood names in the sales data to those in the listings.

The sales data contains abbreviations (`HTS`), sub-area suffixes (`-NORTH`) and misspellings (`POI?T`).
Without a mapping, these sales fail to join and are missing from the yield tables.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.metrics import average_yield
from rentlake.functions.places import AREA_KEY, with_sale_area
from rentlake.operators.spelling import PATTERN_COLUMNS, with_gap_patterns
from rentlake.plans.market import combined_aggregates
from rentlake.storage.scratch import materialize

# Name matching methods, from highest to lowest confidence.
METHODS = ["exact", "spelling", "split", "misread"]
UNMATCHED = "unmatched"

# Common postal abbreviations in place names.
ABBREVIATIONS = {
    "BCH": "BEACH",
    "CTR": "CENTER",
    "FT": "FORT",
    "GDN": "GARDEN",
    "GDNS": "GARDENS",
    "HBR": "HARBOR",
    "HGTS": "HEIGHTS",
    "HL": "HILL",
    "HLS": "HILLS",
    "HTS": "HEIGHTS",
    "MT": "MOUNT",
    "PK": "PARK",
    "PT": "POINT",
    "SQ": "SQUARE",
    "TER": "TERRACE",
    "VLG": "VILLAGE",
}
_SUBAREA_SUFFIX = r" (?:NORTH|SOUTH|EAST|WEST|CENTRAL|UPPER|LOWER)\z"

_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
]


def crosswalk(
    area_totals: DataFrame, min_fuzzy_length: int = 5, typo_ratio: int = 20
) -> DataFrame:
    """Return one row per named sales area with the matching listing neighbourhood in the same borough.

    `match_method` is one of `METHODS`, or `unmatched` with a null `listing_neighbourhood`. A name that also
    appears in the listings is never treated as a sub-area. It is remapped to another spelling only if it
    looks like a typo in both sources: that spelling's listing count is at least `typo_ratio` times the larger
    of the name's own listing and sales counts. Names shorter than `min_fuzzy_length` characters are never
    fuzzy-matched, because short names of different places often differ by a single edit.
    """
    areas = materialize(
        area_totals.dropna(subset="neighborhood").withColumn(
            "plain", _normalize_name(F.col("neighborhood"))
        )
    )
    sales_areas = areas.filter(F.col("sales_count") > 0).select(
        *AREA_KEY, "plain", "sales_count", "listing_count"
    )
    max_listing_count = F.max("target.listing_count").over(
        Window.partitionBy(*AREA_KEY, "as_part")
    )
    match_priority = F.struct(
        F.array_position(F.lit(METHODS), F.col("method")),
        -F.col("target.listing_count"),
        F.col("target.name"),
    )
    best_matches = (
        _find_match_candidates(areas, sales_areas, min_fuzzy_length)
        .withColumn("strongest", max_listing_count)
        .filter(
            F.greatest("target.listing_count", "sales_count") * typo_ratio
            > F.col("strongest")
        )
        .groupBy(*AREA_KEY)
        .agg(F.min_by(F.struct("method", "target"), match_priority).alias("best"))
    )
    return sales_areas.join(best_matches, AREA_KEY, "left").select(
        "borough_name",
        F.col("neighborhood").alias("sales_neighborhood"),
        F.col("best.target.name").alias("listing_neighbourhood"),
        F.coalesce("best.method", F.lit(UNMATCHED)).alias("match_method"),
        "sales_count",
        F.zeroifnull("best.target.listing_count").alias("listing_count"),
    )


def with_listing_names(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a `crosswalk` mapping to the neighbourhood names of clean sales. Unmatched rows keep their name."""
    lookup_df = mapping.select(
        F.col("sales_neighborhood").alias("neighborhood"),
        "borough_name",
        "listing_neighbourhood",
    )
    return (
        with_sale_area(sales)
        .join(lookup_df, AREA_KEY, "left")
        .withColumn("neighborhood", F.coalesce("listing_neighbourhood", "neighborhood"))
        .select(*sales.columns)
    )


def recovered_yield(area_totals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute rental yield per area after applying a `crosswalk`. `recovered_count` is the number of remapped sales."""
    sales_areas = area_totals.select(
        *AREA_KEY,
        "sales_count",
        "sale_total",
        F.col("neighborhood").alias("registered_as")
    )
    recovered_count = F.when(
        F.col("registered_as") != F.col("neighborhood"), F.col("sales_count")
    ).otherwise(0)
    return (
        area_totals.drop("sales_count", "sale_total")
        .unionByName(with_listing_names(sales_areas, mapping), allowMissingColumns=True)
        .groupBy(*AREA_KEY)
        .agg(F.sum(recovered_count).alias("recovered_count"), *combined_aggregates())
        .withColumn("rental_yield", average_yield())
        .drop("avg_availability")
        .dropna()
    )


def _normalize_name(name: Column) -> Column:
    """Strip accents and punctuation from an uppercase name and expand its abbreviations."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
    )
    unaccented = F.regexp_replace(
        F.translate(name, "".join(_ACCENTED), base_letters), r"[\p{M}'.]", ""
    )
    words = F.regexp_extract_all(unaccented, F.lit(r"[^\s/,()-]+"), 0)
    expansions = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    return F.array_join(
        F.transform(
            words, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
        ),
        " ",
    )


def _find_match_candidates(
    areas: DataFrame, sales_areas: DataFrame, min_fuzzy_length: int
) -> DataFrame:
    """Return each sales area's candidate `target` values by `method`. Targets are deduplicated per join key."""
    targets = areas.filter(F.col("listing_count") > 0).select(
        *AREA_KEY,
        "plain",
        F.struct("listing_count", F.col("neighborhood").alias("name")).alias("target")
    )

    def find_matches(
        method: str, source_df: DataFrame, target_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        lookup_df = target_df.groupBy("borough_name", *join_keys).agg(
            F.max("target").alias("target")
        )
        matched_df = source_df.join(lookup_df, ["borough_name", *join_keys])
        return matched_df.select(
            *AREA_KEY, "as_part", "sales_count", F.lit(method).alias("method"), "target"
        )

    def add_fuzzy_patterns(names_df: DataFrame) -> DataFrame:
        return with_gap_patterns(
            names_df.filter(F.length("plain") >= min_fuzzy_length), "plain"
        )

    sales_areas = sales_areas.withColumn("as_part", F.lit(False))
    parent_areas = sales_areas.filter(
        F.col("plain").rlike(_SUBAREA_SUFFIX) & (F.col("listing_count") == 0)
    ).withColumns(
        {
            "plain": F.regexp_replace("plain", _SUBAREA_SUFFIX, ""),
            "as_part": F.lit(True),
        }
    )
    return (
        find_matches("exact", sales_areas, targets, "neighborhood")
        .unionByName(find_matches("spelling", sales_areas, targets, "plain"))
        .unionByName(find_matches("split", parent_areas, targets, "plain"))
        .unionByName(
            find_matches(
                "misread",
                add_fuzzy_patterns(sales_areas.unionByName(parent_areas)),
                add_fuzzy_patterns(targets),
                *PATTERN_COLUMNS
            )
        )
    )
