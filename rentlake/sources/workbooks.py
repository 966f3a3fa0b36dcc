"""An xlsx reader that distributes workbooks across Spark tasks and parses them on the executors."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SHEET_ROW_SCHEMA = "path string, row_number int, cells array<string>, problem string"
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_first_sheet_rows(workbooks: DataFrame, num_columns: int) -> DataFrame:
    """Read the first `num_columns` cells of every row in each workbook's first sheet as strings.

    `row_number` is one-based, and missing or empty cells are null. A file that can't be fully
    parsed produces a single row with only `path` and `problem` set.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield _parse_workbook(path.as_py(), content.as_py(), num_columns)

    return workbooks.select("path", "content").mapInArrow(
        parse_batches, _SHEET_ROW_SCHEMA
    )


def _parse_workbook(path: str, content: bytes, num_columns: int) -> pa.RecordBatch:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            rows = list(_iter_sheet_rows(package, num_columns))
        row_numbers, error_message = range(1, len(rows) + 1), None
    except _WORKBOOK_READ_ERRORS as error:
        rows, row_numbers, error_message = (
            [None],
            [None],
            f"{type(error).__name__}: {error}",
        )
    return pa.record_batch(
        {
            "path": pa.array([path] * len(rows), pa.string()),
            "row_number": pa.array(row_numbers, pa.int32()),
            "cells": pa.array(rows, pa.list_(pa.string())),
            "problem": pa.array([error_message] * len(rows), pa.string()),
        }
    )


def _iter_sheet_rows(
    package: zipfile.ZipFile, num_columns: int
) -> Iterator[list[str | None]]:
    sheet_part, shared_strings = _locate_first_sheet(package)
    with package.open(sheet_part) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.rpartition("}")[2] != "row":
                continue
            cells, column_index = [None] * num_columns, -1
            for cell in element.iterfind("{*}c"):
                column_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else column_index + 1
                )
                if column_index < num_columns:
                    cells[column_index] = (
                        _parse_cell_value(cell, shared_strings) or None
                    )
            element.clear()
            yield cells


def _locate_first_sheet(package: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's path within the package and the workbook's shared strings table."""
    parts, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        package.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and part in package.namelist()
        ):
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(package.read(part))
            ]
    sheet = ElementTree.fromstring(package.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_ids = [value for name, value in sheet.items() if name.endswith("}id")]
    return parts[relationship_ids[0]], shared_strings


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address such as `AB12`."""
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter.upper()) - ord("A") + 1
    return column_number - 1
