"""Safe casts for raw string columns, referenced by name. Malformed values become null instead of raising.

Each conversion validates the format before casting. Spark's casts alone are too permissive
(`1e3`, `NaN`, the date `2020`), and they incur the cost of an exception for every rejected value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.names import quoted

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_NUMBER_PATTERN = r"^\s*+[+-]?+[0-9]++(?:\.[0-9]++)?+\s*+\z"
_LEADING_DATE_PATTERN = rf"^\s*+{DATE_PATTERN}(?:[ T]|\s*+\z)"
_TIMESTAMP_PATTERN = rf"^{DATE_PATTERN}T{TIME_PATTERN}\z"


def whole_number(column: str, integer_type: str = "int") -> Column:
    """Parse a plain decimal string, truncating toward zero. Return null if it overflows `integer_type`."""
    return F.expr(
        f"try_cast(substring_index({_null_unless_matches(column, _NUMBER_PATTERN)}, '.', 1) AS {integer_type})"
    )


def integer_part(column: str) -> Column:
    """Parse like `whole_number` without format validation, for columns known to contain only plain decimals."""
    return F.expr(f"try_cast(substring_index({quoted(column)}, '.', 1) AS int)")


def real_number(column: str) -> Column:
    """Parse a plain decimal string as a 32-bit float."""
    return F.expr(f"try_cast({_null_unless_matches(column, _NUMBER_PATTERN)} AS float)")


def has_fraction(column: str) -> Column:
    """Return whether a plain decimal string has a nonzero fractional part, which `whole_number` would truncate."""
    text = F.col(quoted(column))
    return text.contains(".") & text.rlike(r"\.0*+[1-9]")


def leading_date(column: str) -> Column:
    """Parse a leading yyyy-MM-dd date, either on its own or followed by a space or `T`."""
    return F.expr(
        f"try_cast({_null_unless_matches(column, _LEADING_DATE_PATTERN)} AS date)"
    )


def day_of_timestamp(column: str) -> Column:
    """Extract the date from a valid timestamp formatted exactly as yyyy-MM-ddTHH:mm:ss."""
    return F.expr(
        f"try_cast({_null_unless_matches(column, _TIMESTAMP_PATTERN)} AS date)"
    )


def is_in_range(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Check a parsed number against inclusive bounds. In a filter, `between` would parse it once per bound."""
    return (
        F.abs(value - (lower_bound + upper_bound) / 2)
        <= (upper_bound - lower_bound) / 2
    )


def _null_unless_matches(column: str, pattern: str) -> str:
    return f"if({quoted(column)} RLIKE r'{pattern}', {quoted(column)}, NULL)"
