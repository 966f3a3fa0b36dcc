"""Factories for synthetic test rows and files. Rows are valid by default; tests override fields as needed."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rentlake.sources.raw import SCHEMAS
from rentlake.storage.lakehouse import Lakehouse

NEW_YEAR = datetime(2026, 1, 1)


def listing(**changes: object) -> dict:
    return {
        "id": 1,
        "name": "Loft",
        "host_id": 1,
        "neighbourhood_group": "Manhattan",
        "neighbourhood": "Harlem",
        "latitude": "40.81",
        "longitude": "-73.95",
        "room_type": "Private room",
        "price": "100",
        "minimum_nights": "1",
        "number_of_reviews": "10",
        "last_review": "2025-06-01",
        "reviews_per_month": "1.9",
        "availability_365": "200",
    } | changes


def sale(**changes: object) -> dict:
    return {
        "row_index": 1,
        "borough": "1",
        "neighborhood": "HARLEM",
        "building_class_category": "07 RENTALS",
        "address": "1 A ST",
        "land_square_feet": "1000",
        "gross_square_feet": "2000",
        "year_built": "1900",
        "sale_price": "1000000",
        "sale_date": "2022-01-11 00:00:00",
        "delivered_at": datetime(2022, 2, 5, 6),
    } | changes


def reading(
    day: str = "2022-01-11",
    high: str = "6.0",
    low: str = "-2.0",
    mean: str = "2.5",
    **changes: object,
) -> dict:
    return {
        "location": f"{day}T00:00:00",
        "city1": high,
        "city2": low,
        "city3": mean,
    } | changes


def update(update_id: int, hour: float, delay: float = 0, **changes: object) -> dict:
    """Build a listing update with an event time `hour` hours after `NEW_YEAR`, received `delay` hours later."""
    timestamps = {
        "changed_at": NEW_YEAR + timedelta(hours=hour),
        "received_at": NEW_YEAR + timedelta(hours=hour + delay),
    }
    return {"update_id": update_id, **timestamps, "change_type": "upsert"} | listing(
        **changes
    )


def make_landed_file(path: str, content: str | bytes) -> dict:
    return {"path": f"landing-zone/{path}", "modified_at": NEW_YEAR, "content": content}


def make_csv_text(records: Iterable[Iterable[object]], line_end: str = "\n") -> str:
    """Serialize records to CSV text using the standard library's csv module."""

    def format_line(record: Iterable[object]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    return "".join(map(format_line, records))


def make_workbook(
    rows: Sequence[Sequence[object]], use_shared_strings: bool = False
) -> bytes:
    """Build an xlsx file with `rows` in its first sheet. Strings are inline unless `use_shared_strings` is set."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not use_shared_strings:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence[object]) -> str:
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    rows_xml = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    return make_workbook_from_xml(rows_xml, "".join(shared_strings))


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an xlsx file from XML fragments. The first sheet is deliberately not stored in sheet1.xml."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet name="daily" r:id="b"/>'
        '<sheet name="notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_arrow_table(table, rows), SCHEMAS[table])


def make_raw_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table to `output_dir` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_raw_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Simulate a new session by returning a lakehouse with the same storage and no catalog entries."""
    return Lakehouse(lake.spark, lake.root, prefix=f"{lake.prefix}again_")
