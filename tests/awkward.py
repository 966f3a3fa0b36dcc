"""Synthetic raw tables with deliberately malformed, low-cardinality values that produce many ties and duplicates."""

import random
from datetime import date, datetime, timedelta

from rentlake.sources.raw import LISTING_COLUMNS, SALE_COLUMNS
from tests.making import (
    NEW_YEAR,
    make_csv_text,
    make_landed_file,
    listing,
    reading,
    sale,
    update,
    make_workbook,
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    " -  ",
    "$120",
    "1,200",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "٣٣",
    "4 4",
    "2147483648",
    "-7",
    "0",
]
SPELLINGS = [
    "Harlem",
    " harlem ",
    "HARLEM",
    "Harlen",
    "Arlen",
    "Élan",
    "Elan",
    "🌿 Park",
    "🌳 Park",
    "\tHarlem",
]
NAMES = [*SPELLINGS, "", " ", None]
FIRST_DAY = date(2019, 12, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    return {
        "listings": generator.with_copies([generator.listing() for _ in range(500)]),
        "property_sales": generator.with_copies([generator.sale() for _ in range(700)]),
        "weather_sheet": generator.with_copies(
            [generator.reading() for _ in range(300)]
        ),
        "listing_updates": generator.with_copies(
            [generator.update(number) for number in range(400)]
        ),
        "landing_files": generator.text_files(),
        "weather_workbooks": generator.workbooks(),
    }


class _TestDataGenerator(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list = EDGE_CASE_NUMBERS
    ) -> object:
        return self.choice(edge_cases if self.random() < 0.1 else common_values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 40
        return self.sample(rows, len(rows))

    def day(self) -> date:
        return FIRST_DAY + timedelta(
            days=self.choice([0, 100, 200, 365, 730, 1100]) + self.randrange(40)
        )

    def listing(self) -> dict:
        return listing(
            id=self.choice([7, self.randrange(-5, 120), self.randrange(120)]),
            name=self.choice(
                ["Loft", 'A "big", bright\r\nroom', "back\\", "", None, "近地铁"]
            ),
            host_id=self.mostly([1, 1, self.randrange(90)], [None]),
            neighbourhood_group=self.mostly(
                ["Manhattan", "Queens"], ["manhattan", "Unknown", "Queens ", "", None]
            ),
            neighbourhood=self.choice(NAMES),
            latitude=self.mostly(
                ["40.7", f"40.7{self.randrange(15):02}"],
                ["40", "42", "41.9", "0.0", "x", None],
            ),
            longitude=self.mostly(
                ["-73.9", f"-73.9{self.randrange(15):02}"],
                ["-75", "-73", "-72.9", None],
            ),
            room_type=self.mostly(
                ["Private room", "Entire home/apt"], [None, f"Tent {self.randrange(9)}"]
            ),
            price=self.mostly(
                [
                    "20",
                    "21",
                    "50",
                    "100",
                    "100.00",
                    " 150\t",
                    "+0200",
                    "99.9",
                    "2147483647",
                ]
            ),
            minimum_nights=self.mostly(["1", "2.5", "30", "1", "0.9"]),
            number_of_reviews=self.mostly(["1", "10"]),
            reviews_per_month=self.mostly(["0.5", "-0.5", "3.0"]),
            availability_365=self.mostly(
                ["31", "365", "365.9", "200"], [*EDGE_CASE_NUMBERS, "30", "366"]
            ),
        )

    def sale(self) -> dict:
        day = self.day()
        malformed_dates = [
            None,
            "",
            "2021-02-29",
            "01/02/2020",
            f"{day}x",
            "2020-1-5",
            "2020",
        ]
        return sale(
            row_index=self.randrange(3),
            borough=self.mostly(
                ["1", "4", "4.0", " 1"], ["2", "9", "0", "-1", "BK", "", None]
            ),
            neighborhood=self.choice([*NAMES, "ONLY SOLD"]),
            building_class_category=self.mostly(
                ["01 HOUSES", "07 RENTALS"], [None, "07 RENTALS "]
            ),
            address=self.mostly(
                ["1 A ST", " 1 a st ", f"{self.randrange(40)} B ST"], [None, "", " "]
            ),
            land_square_feet=self.mostly(["1", "900"]),
            gross_square_feet=self.mostly(
                ["1000", "2000.5", "1500"], [*EDGE_CASE_NUMBERS, "1"]
            ),
            year_built=self.mostly(
                ["1800", "2026", "1950.0"], [*EDGE_CASE_NUMBERS, "1799", "2027"]
            ),
            sale_price=self.mostly(
                ["400000", "500000", "600000"],
                [*EDGE_CASE_NUMBERS, "10000", "10001", "9000000", "2147483647"] * 2,
            ),
            sale_date=self.mostly(
                [f"{day} 00:00:00", f"{day}", f" {day}T99 "], malformed_dates
            ),
            delivered_at=datetime(
                self.choice([2020, 2021, 2024]), self.choice([1, 6, 12]), 1
            ),
        )

    def reading(self) -> dict:
        day = self.day() + timedelta(days=3)
        return reading(
            high=self.mostly(["12", "30.5", "49.9"], [*EDGE_CASE_NUMBERS, "50"]),
            low=self.mostly(["-19.9", "-5", "0"], [*EDGE_CASE_NUMBERS, "-20"]),
            mean=self.mostly(["-0.1", "0", "5", " 4.9", "12", "-5"]),
            location=self.mostly(
                [f"{day}T00:00:00", f"{day}T23:59:59"],
                [None, "lat", f"{day}", f"{day}T24:00:00"],
            ),
        )

    def update(self, number: int) -> dict:
        row = update(
            number,
            self.randrange(200) / 4,
            self.mostly([0], [0.25, 9, 70]),
            **self.listing(),
        )
        return row | {
            "change_type": self.mostly(["upsert"], ["delete", "delete", "DELETE"])
        }

    def text_files(self) -> list[dict]:
        def make_listings_csv(line_terminator: str = "\n") -> str:
            records = [
                [*self.listing().values(), "surplus"][: self.mostly([14], [3, 15])]
                for _ in range(60)
            ]
            return make_csv_text([LISTING_COLUMNS, *records], line_terminator)

        def make_sales_csv(columns: list[str], *extra_headers: str) -> str:
            headers = [
                "",
                *(name.replace("_", " ").title() for name in columns),
                *extra_headers,
            ]
            rows = [self.sale() for _ in range(60)]
            return make_csv_text(
                [
                    headers,
                    *(
                        [row["row_index"], *map(row.get, columns), 12345678901]
                        for row in rows
                    ),
                ]
            )

        contents = {
            "listings/a.csv": make_listings_csv(),
            "listings/b.csv": "\N{BOM}\r\n" + make_listings_csv("\r\n") + "\r\n",
            "listings/c.csv": make_listings_csv().rstrip("\n"),
            "listings/renamed.csv": make_listings_csv().replace("price", "rate"),
            "listings/upper.CSV": make_listings_csv(),
            "listings/cut.csv.tmp": make_listings_csv()[:300],
            "listings/header only.csv": make_csv_text([LISTING_COLUMNS]),
            "listings/empty.csv": "",
            "property_sales/a.csv": make_sales_csv(SALE_COLUMNS).upper(),
            "property_sales/b.csv": make_sales_csv(SALE_COLUMNS[::-1], " zip code "),
            "property_sales/c.csv": make_sales_csv(
                SALE_COLUMNS, "NOTE", "Note", "  ", "", "a.b `c`, (d)"
            ),
            "property_sales/d.csv": make_sales_csv(SALE_COLUMNS[1:]),
            "property_sales/blank.csv": "\N{BOM}\n\n",
            "elsewhere.csv": 'day,time,mixed\n2020-02-29,2020-02-29, \n""\n2021-01-01 ,2021-01-01T10:00:00,1\n',
        }
        return [
            make_landed_file(path, content)
            | {"modified_at": NEW_YEAR + timedelta(hours=self.randrange(9))}
            for path, content in contents.items()
        ]

    def workbooks(self) -> list[dict]:
        def make_weather_workbook(shared_strings: bool) -> bytes:
            rows = [list(self.reading().values()) for _ in range(80)]
            return make_workbook(
                [["location", "City", "City", "City"], *rows], shared_strings
            )

        contents = {
            "inline": make_weather_workbook(False),
            "shared": make_weather_workbook(True),
            "cut": make_weather_workbook(True)[:500],
        }
        return [
            make_landed_file(f"weather/{name}.xlsx", content)
            for name, content in contents.items()
        ]
