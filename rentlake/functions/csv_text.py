"""Parse RFC 4180 CSV content held in a string column into arrays of records and fields.

Spark's CSV reader assumes one header for all files, and `from_csv` parses one record with a fixed schema.
These expressions support a different header per file and still run entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
# A record never starts at the byte-order mark, a line ending or the end of the file.
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(content: Column) -> Column:
    """Split file content into record strings, starting with the header. Empty lines are skipped."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def first_record(content: Column) -> Column:
    """Extract the header record without scanning further. Return null if the file has no records."""
    return F.regexp_substr(content, F.lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields become empty strings."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)
