"""Table definitions for the medallion plan, with their schema evolution rules."""

from rentlake.storage.appending import BATCH_ID_COLUMN
from rentlake.storage.lakehouse import Table
from rentlake.storage.schema_rules import SchemaRule

# Source tables. They are passed to a refresh and never written.
LANDED_FILE_LIST = Table("landing", "file_list")
LANDED_LISTING_FILES = Table("landing", "listing_files")
LANDED_SALES_FILES = Table("landing", "sales_files")
LANDED_WORKBOOKS = Table("landing", "workbooks")
# Workbooks are parsed once and materialized in scratch storage for the two tables that read them.
SHEET_ROWS = Table("landing", "sheet_rows")

LANDING_MANIFEST = Table("audit", "landing_manifest")
REFUSED_LISTING_FILES = Table("audit", "refused_listing_files")
SALES_FILE_HEADERS = Table("audit", "sales_file_headers")
WORKBOOK_LOG = Table("audit", "workbook_log")

BRONZE_LISTINGS = Table("bronze", "listings", SchemaRule.STRICT)
BRONZE_SALES = Table("bronze", "property_sales", SchemaRule.MERGE)
BRONZE_WEATHER = Table("bronze", "weather", SchemaRule.STRICT)

# Bronze tables with inferred column types, for exploration. Silver is always built from the raw strings.
TYPED_LISTINGS = Table("bronze", "typed_listings")
TYPED_SALES = Table("bronze", "typed_property_sales")

# Bronze tables that streaming ingestion appends to.
ARRIVED_LISTINGS = Table("bronze", "arrived_listings", partition_by=BATCH_ID_COLUMN)
ARRIVED_SALES = Table(
    "bronze", "arrived_property_sales", SchemaRule.MERGE, BATCH_ID_COLUMN
)

SILVER_LISTINGS = Table("silver", "listings")
SILVER_SALES = Table("silver", "property_sales")
SILVER_WEATHER = Table("silver", "weather", SchemaRule.STRICT)

# Used only when `match_names` is enabled. The crosswalk is published, then applied to the sales on read.
NEIGHBORHOOD_CROSSWALK = Table("silver", "neighborhood_crosswalk")
RENAMED_SALES = Table("silver", "renamed_sales")

PROPERTY_REVENUE = Table("gold", "property_revenue")
NEIGHBORHOOD_STATS = Table("gold", "neighborhood_stats")
PROPERTY_STATS = Table("gold", "property_stats")
WEATHER_TRENDS = Table("gold", "weather_trends")
RENTALS = Table("gold", "rentals")
HIGH_DEMAND_NEIGHBORHOODS = Table("gold", "high_demand_neighborhoods")
RENTAL_YIELD = Table("gold", "rental_yield")
SEASONAL_TRENDS = Table("gold", "seasonal_trends")
INVESTMENT_OPPORTUNITIES = Table("gold", "investment_opportunities")
TOP_PROPERTIES = Table("gold", "top_properties", SchemaRule.STRICT)
TOP_LISTINGS = Table("gold", "top_listings", SchemaRule.STRICT)

LANDED = (LANDED_FILE_LIST, LANDED_LISTING_FILES, LANDED_SALES_FILES, LANDED_WORKBOOKS)
AUDIT = (LANDING_MANIFEST, REFUSED_LISTING_FILES, SALES_FILE_HEADERS, WORKBOOK_LOG)
BRONZE = (BRONZE_LISTINGS, BRONZE_SALES, BRONZE_WEATHER)
TYPED_BRONZE = (TYPED_LISTINGS, TYPED_SALES)
SILVER = (SILVER_LISTINGS, SILVER_SALES, SILVER_WEATHER)
GOLD = (
    PROPERTY_REVENUE,
    NEIGHBORHOOD_STATS,
    PROPERTY_STATS,
    HIGH_DEMAND_NEIGHBORHOODS,
    RENTAL_YIELD,
    SEASONAL_TRENDS,
    INVESTMENT_OPPORTUNITIES,
    TOP_PROPERTIES,
    TOP_LISTINGS,
)
# No downstream tables depend on these, so a refresh publishes them only on request.
EXTRA_GOLD = (RENTALS, WEATHER_TRENDS)
SILVER_AND_ALL_GOLD = (*SILVER, *GOLD, *EXTRA_GOLD)
