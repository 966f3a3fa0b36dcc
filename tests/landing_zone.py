"""A synthetic landing zone with five files (two deliberately invalid) and its expected refresh report."""

from pathlib import Path

from rentlake.sources.raw import LISTING_COLUMNS, SALE_COLUMNS
from tests.making import make_csv_text, listing, reading, sale, make_workbook

SALE_TITLES = ["", *(name.upper().replace("_", " ") for name in SALE_COLUMNS)]
LISTINGS = [listing(), listing(), listing(id=2, price="200"), listing(id=3, price="$5")]
SALES = [
    sale(),
    sale(),
    sale(row_index=2),
    sale(year_built="2026", sale_price="500000"),
    sale(sale_price="0"),
]
TEXT_FILES = {
    "listings/a.csv": make_csv_text(
        [LISTING_COLUMNS, *(row.values() for row in LISTINGS)]
    ),
    "listings/refused.csv": "id,rate\n9,100\n",
    "property_sales/a.csv": make_csv_text(
        [SALE_TITLES, *(list(row.values())[:-1] for row in SALES)]
    ),
}
WORKBOOKS = {
    "weather/a.xlsx": make_workbook(
        [
            ["location", "City", "City", "City"],
            ["lat", 40, 40, 40],
            list(reading().values()),
        ]
    ),
    "weather/cut.xlsx": b"PK",
}
BROKEN_FILES = ["listings/refused.csv", "weather/cut.xlsx"]
EXPECTED_REPORT = [
    ("bronze", "listings", 4, None),
    ("bronze", "property_sales", 5, None),
    ("bronze", "weather", 2, None),
    ("silver", "listings", 2, 300),
    ("silver", "property_sales", 3, 2_500_000),
    ("silver", "weather", 1, None),
    ("gold", "property_revenue", 1, None),
    ("gold", "neighborhood_stats", 1, None),
    ("gold", "property_stats", 1, None),
    ("gold", "high_demand_neighborhoods", 1, 2),
    ("gold", "rental_yield", 1, None),
    ("gold", "seasonal_trends", 1, 6),
    ("gold", "investment_opportunities", 1, 2),
    ("gold", "top_properties", 3, None),
    ("gold", "top_listings", 2, None),
]


def write_landing_zone(landing_dir: Path) -> Path:
    for relative_path, content in (TEXT_FILES | WORKBOOKS).items():
        path = landing_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return landing_dir
