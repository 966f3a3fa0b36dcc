"""Borough, area and property join keys for listings and sales.

An *area* is identified by the unmodified borough name and the trimmed, uppercased neighbourhood
name. A *property* is identified by the borough name and an address normalized in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AREA_KEY = ["neighborhood", "borough_name"]
PROPERTY_KEY = ["borough_name", "address"]

# Maps the area key columns to their names in the listings source.
LISTING_COLUMN_MAP = {
    "neighborhood": "neighbourhood",
    "borough_name": "neighbourhood_group",
}

# Borough codes used in the sales register.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}
UNKNOWN_BOROUGH = "Unknown"

# Bounding box for valid coordinates, and metres per degree within it.
LATITUDE_RANGE = (40, 42)
LONGITUDE_RANGE = (-75, -73)
METRES_PER_DEGREE_NORTH = 111_200
METRES_PER_DEGREE_EAST = 84_300


def borough_name(code: Column) -> Column:
    """Map a borough code from the sales register to its name."""
    borough_map = F.create_map(
        *(F.lit(part) for entry in BOROUGHS.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(borough_map, code), F.lit(UNKNOWN_BOROUGH))


def place_name(text: Column | str) -> Column:
    """Trim and uppercase a neighbourhood or address for matching."""
    return F.upper(F.trim(text))


def has_valid_coordinates() -> Column:
    """Return whether a cleaned listing's coordinates are within the bounding box."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def projected_coordinates() -> dict[str, Column]:
    """Project valid coordinates to `x` and `y` in metres from the bounding box's south-west corner, without rounding."""
    return {
        "x": (F.col("longitude").cast("double") - LONGITUDE_RANGE[0])
        * METRES_PER_DEGREE_EAST,
        "y": (F.col("latitude").cast("double") - LATITUDE_RANGE[0])
        * METRES_PER_DEGREE_NORTH,
    }


def with_listing_area(listings: DataFrame) -> DataFrame:
    """Add the `AREA_KEY` columns to cleaned listings, leaving the source columns unchanged."""
    return listings.withColumns(
        {
            "neighborhood": place_name("neighbourhood"),
            "borough_name": F.col("neighbourhood_group"),
        }
    )


def with_sale_area(sales: DataFrame) -> DataFrame:
    """Normalize the neighbourhood of cleaned sales for use in the area key."""
    return sales.withColumn("neighborhood", place_name("neighborhood"))


def with_property(sales: DataFrame) -> DataFrame:
    """Normalize the address of cleaned sales and drop rows without an address or sale date."""
    normalized_df = sales.withColumn("address", place_name("address"))
    return normalized_df.filter(
        (F.col("address") != "") & F.col("sale_date").isNotNull()
    )
