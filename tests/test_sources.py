"""Round-trip tests for the file sources. All file contents, including malformed ones, are synthetic."""

import csv
import io

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlake.operators.inference import with_inferred_types
from rentlake.plans import bronze, silver
from rentlake.sources import delimited, landing
from rentlake.sources.raw import LISTING_COLUMNS, read_raw
from tests.comparing import assert_rows_equal
from tests.making import (
    make_csv_text,
    make_landed_file,
    listing,
    make_raw_df,
    make_workbook,
    make_workbook_from_xml,
)

HEADER = ["location", "City", "City", "City"]
FIELD_STRATEGY = st.text(' a,"\\\r\n#é🌿\N{BOM}\N{LINE SEPARATOR}', max_size=6)
RECORDS_STRATEGY = st.lists(
    st.lists(FIELD_STRATEGY, min_size=1, max_size=4), max_size=12
)


def text_files(spark, contents):
    return make_raw_df(
        spark,
        "landing_files",
        [make_landed_file(path, content) for path, content in contents.items()],
    )


def workbooks(spark, *contents):
    files = [
        make_landed_file(f"{n}.xlsx", content) for n, content in enumerate(contents)
    ]
    return bronze.sheet_rows(make_raw_df(spark, "weather_workbooks", files))


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    records=RECORDS_STRATEGY,
    line_end=st.sampled_from(["\n", "\r\n", "\n\r\n"]),
    mark=st.sampled_from(["", "\N{BOM}"]),
)
def test_csv_round_trip(spark, records, line_end, mark):
    files_df = text_files(
        spark, {"a.csv": mark + make_csv_text([["a", "b", "c"], *records], line_end)}
    )
    expected = [
        tuple(field or None for field in [*record, "", ""][:3]) for record in records
    ]
    assert_rows_equal(delimited.read_by_position(files_df, ["a", "b", "c"]), expected)


def test_long_quoted_field_is_not_truncated(spark):
    name = 'say "hello",\n' * 100_000
    files_df = text_files(
        spark, {"a.csv": make_csv_text([["name", "price"], [name, 5]])}
    )
    assert_rows_equal(
        delimited.read_by_position(files_df, ["name", "price"]), [(name, "5")]
    )


def test_unescaped_quote_in_field_does_not_consume_later_records(spark):
    files_df = text_files(spark, {"a.csv": 'name,price\n32" screen,5\nplain,6\n'})
    assert_rows_equal(
        delimited.read_by_position(files_df, ["name", "price"]),
        [('32" screen', "5"), ("plain", "6")],
    )


def test_sample_listing_parsing_matches_csv_module(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist():
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(file["content"].removeprefix("\N{BOM}"), newline="")
                ),
            )
        )
        if file["path"].endswith(".csv") and records[:1] == [LISTING_COLUMNS]:
            expected += [
                tuple(field or None for field in (record + [""] * 14)[:14])
                for record in records[1:]
            ]
    assert_rows_equal(
        bronze.listings(read_raw(spark, sample_dir, "landing_files")), expected
    )


def test_rejected_listing_files_are_reported_with_header_differences(spark):
    valid_csv = make_csv_text([LISTING_COLUMNS, listing().values()])
    contents = {
        "good.csv": valid_csv,
        "renamed.csv": valid_csv.replace("price", "rate"),
        "empty.csv": "",
        "note.txt": "hello",
    }
    files_df = text_files(
        spark, {f"listings/{name}": content for name, content in contents.items()}
    )
    assert bronze.listings(files_df).count() == 1
    assert_rows_equal(
        bronze.refused_listing_files(files_df).drop("titles"),
        [
            ("landing-zone/listings/renamed.csv", ["price"], ["rate"]),
            ("landing-zone/listings/empty.csv", LISTING_COLUMNS, []),
        ],
    )


def test_columns_match_across_files_by_normalized_name(spark):
    files_df = text_files(
        spark,
        {
            "a": ",SALE PRICE,NOTE,Note, \n1,100,x,y,z\n",
            "b": " sale price ,ZIP\n200,10001\n",
        },
    )
    parsed_df = delimited.read_by_header(files_df, expected=["sale_price", "address"])
    assert parsed_df.columns == [
        "_c0",
        "SALE_PRICE",
        "ZIP",
        "NOTE2",
        "Note3",
        "Unnamed_Column",
        "address",
    ]
    assert_rows_equal(
        parsed_df,
        [
            ("1", "100", None, "x", "y", "z", None),
            (None, "200", "10001", None, None, None, None),
        ],
    )


def test_files_with_unrecognized_headers_are_reported_and_loaded_regardless_of_column_count(
    spark,
):
    unrecognized_files = {
        f"property_sales/{n}.csv": make_csv_text(
            [[f"t{n}_{i}" for i in range(10)], [n]]
        )
        for n in range(1001)
    }
    files_df = text_files(
        spark, unrecognized_files | {"property_sales/known.csv": "Sale Price\n5\n"}
    )
    sales_df = bronze.property_sales(files_df)
    assert len(sales_df.columns) == 10_020
    assert_rows_equal(
        sales_df.select("t1000_0", "sale_price").distinct(),
        [("1000", None), (None, "5"), (None, None)],
    )
    assert_rows_equal(
        bronze.sales_headers(files_df).groupBy("has_known_title").count(),
        [(True, 1), (False, 1001)],
    )


def test_export_normalizes_column_names_and_supports_type_inference(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(',SALE PRICE,City,City, \n1,2.5,"a ""b""\nc",d,\n')
    untyped_df = delimited.read_export(spark, str(path))
    assert untyped_df.columns == [
        "_c0",
        "SALE_PRICE",
        "City2",
        "City3",
        "Unnamed_Column",
    ]
    assert_rows_equal(untyped_df, [("1", "2.5", 'a "b"\nc', "d", None)])
    assert with_inferred_types(untyped_df).dtypes[:2] == [
        ("_c0", "int"),
        ("SALE_PRICE", "double"),
    ]
    with pytest.raises(ValueError, match="unbalanced quote"):
        delimited.read_export(spark, str(path), split_lines=True)


def test_sample_listings_export_round_trip_preserves_clean_rows(
    spark, sample_dir, tmp_path
):
    raw_df = read_raw(spark, sample_dir, "listings")
    (tmp_path / "export.csv").write_bytes(
        make_csv_text([LISTING_COLUMNS, *raw_df.collect()]).encode()
    )
    exported_df = delimited.read_export(spark, str(tmp_path / "export.csv"))
    assert_rows_equal(
        silver.clean_listings(exported_df),
        silver.clean_listings(raw_df.replace("", None)),
    )


@pytest.mark.parametrize("shared", [False, True])
def test_workbook_round_trip(spark, shared):
    rows = [
        ["unit", " °C ", "<&>", None],
        [None, None, None, None, "beyond D"],
        ["day", None, -1.25, 7],
        ["", 1],
        [],
    ]
    assert_rows_equal(
        bronze.weather(workbooks(spark, *[make_workbook([HEADER, *rows], shared)] * 2)),
        [
            ("unit", " °C ", "<&>", None),
            ("day", None, "-1.25", "7"),
            (None, "1", None, None),
        ]
        * 2,
    )


def test_workbook_parses_cells_without_references_and_with_rich_text(spark):
    cells_xml = '<c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>x</v></c><c r="AB2"><v>9</v></c>'
    shared_strings_xml = (
        "<si><r><t>ma</t></r><r><t>x</t></r><rPh><t>hint</t></rPh></si>"
    )
    content = make_workbook_from_xml(
        f"<row/><row>{cells_xml}</row>", shared_strings_xml
    )
    assert_rows_equal(
        bronze.weather(workbooks(spark, content)), [("max", None, "x", None)]
    )


def test_corrupt_workbooks_are_skipped_and_reported(spark):
    valid_workbook = make_workbook([HEADER, ["day", 1, 2, 3]])
    corrupt_workbooks = [
        b"",
        valid_workbook[:200],
        make_workbook_from_xml("<row/><row><c><v>1</v></c></row><row>"),
        make_workbook_from_xml('<row/><row><c t="s"><v>5</v></c></row>'),
    ]
    sheet_rows_df = workbooks(spark, *corrupt_workbooks, valid_workbook)
    assert_rows_equal(bronze.weather(sheet_rows_df), [("day", "1", "2", "3")])
    assert_rows_equal(
        bronze.workbook_log(sheet_rows_df).selectExpr(
            "path", "names", "problem IS NOT NULL"
        ),
        [
            *((f"landing-zone/{n}.xlsx", None, True) for n in range(4)),
            ("landing-zone/4.xlsx", ["location", "City1", "City2", "City3"], False),
        ],
    )


def test_landing_zone_is_read_with_root_relative_paths(spark, tmp_path):
    landing_dir = tmp_path / "drop box"
    (landing_dir / "listings/day=1").mkdir(parents=True)
    (landing_dir / "listings/day=1/a b+c%.csv").write_bytes("\N{BOM}é\n".encode())
    (landing_dir / "daily (1).xlsx").write_bytes(b"1234")
    (landing_dir / "listings/empty.csv").touch()
    (landing_dir / "listings/day=1/deeper").mkdir()
    (landing_dir / "listings/day=1/deeper/_empty.xlsx").touch()
    landing_zone = landing.read_landing_zone(spark, str(landing_dir))
    assert_rows_equal(
        landing_zone.listing_files.select("content"), [("\N{BOM}é\n",), ("",)]
    )
    assert_rows_equal(landing_zone.workbooks.select("content"), [(b"1234",), (b"",)])
    assert not any(
        path.endswith(".csv")
        for path in landing_zone.workbooks.inputFiles()
        + landing_zone.manifest.inputFiles()
    )
    assert_rows_equal(
        landing_zone.manifest.drop("modified_at"),
        [
            ("text", "landing-zone/listings/day=1/a b+c%.csv", "a b+c%.csv", 6),
            ("text", "landing-zone/listings/empty.csv", "empty.csv", 0),
            (
                "workbook",
                "landing-zone/listings/day=1/deeper/_empty.xlsx",
                "_empty.xlsx",
                0,
            ),
            ("workbook", "landing-zone/daily (1).xlsx", "daily (1).xlsx", 4),
        ],
    )
