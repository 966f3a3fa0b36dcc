"""Infer the narrowest data type compatible with every value of a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.conversions import DATE_PATTERN, TIME_PATTERN
from rentlake.functions.names import quoted

# One bit flag per candidate type, narrowest type first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with a string. Aggregate with `bit_and` for a whole column."""

    def to_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    numeric_mask = (
        F.when(
            value.contains(".") | value.try_cast("bigint").isNull(), to_mask("double")
        )
        .when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            to_mask("int", "bigint", "double"),
        )
        .otherwise(to_mask("bigint", "double"))
    )
    is_datetime = (
        value.rlike(rf"^{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?\z")
        & F.substring(value, 1, 10).try_cast("date").isNotNull()
    )
    datetime_mask = F.when(
        F.length(value) == 10, to_mask("date", "timestamp")
    ).otherwise(to_mask("timestamp"))
    return (
        F.when(value.rlike(r"^[+-]?+[0-9]++(?:\.[0-9]++)?+\z"), numeric_mask)
        .when(is_datetime, datetime_mask)
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a `compatible_type_mask`, falling back to string."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot columns of the same type into rows of column `position` and `value`."""
    return df.select(F.posexplode(F.array("*")).alias("position", "value"))


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type compatible with all its non-null values.

    Inference runs one full scan, so no value is lost in the cast. Timestamps are cast to `timestamp_ntz`.
    """
    non_null_values = unpivot_columns(texts).filter(F.col("value").isNotNull())
    types = dict(
        non_null_values.groupBy("position")
        .agg(narrowest_type(F.bit_and(compatible_type_mask(F.trim("value")))))
        .collect()
    )

    def build_cast_expr(position: int, name: str) -> str:
        data_type = types.get(position, "string").replace("timestamp", "timestamp_ntz")
        return (
            name
            if data_type == "string"
            else f"CAST(trim({name}) AS {data_type}) AS {name}"
        )

    return texts.selectExpr(
        *(
            build_cast_expr(position, quoted(name))
            for position, name in enumerate(texts.columns)
        )
    )
