"""Schema enforcement and evolution rules for overwriting an existing table."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.functions.names import quoted


class SchemaRule(Enum):
    """STRICT allows no changes, MERGE keeps existing columns and adds new ones, REPLACE allows any change."""

    STRICT = "strict"
    MERGE = "merge"
    REPLACE = "replace"


class SchemaMismatchError(ValueError):
    """Raised when a write violates the table's schema rule."""


def conform_to_schema(
    df: DataFrame, target_schema: StructType, rule: SchemaRule, table_name: str
) -> DataFrame:
    """Validate `df` against `rule` and align it with the schema the table will have after the write.

    Columns are matched by name, case-insensitively. Existing columns keep their case and position.
    """
    if rule is SchemaRule.REPLACE or df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]:
        return df

    target_fields = {field.name.lower(): field for field in target_schema}
    source_fields = {field.name.lower(): field for field in df.schema}
    new_columns = [
        field.name for key, field in source_fields.items() if key not in target_fields
    ]
    errors = [
        f"column {field.name} is {field.dataType.simpleString()}, not {source_fields[key].dataType.simpleString()}"
        for key, field in target_fields.items()
        if key in source_fields
        and field.dataType.simpleString() != source_fields[key].dataType.simpleString()
    ]
    if rule is SchemaRule.STRICT:
        errors += [
            f"column {field.name} is missing"
            for key, field in target_fields.items()
            if key not in source_fields
        ]
        errors += [f"column {name} is new" for name in new_columns]
    if errors:
        raise SchemaMismatchError(
            f"Refusing to write {table_name}: {'; '.join(errors)}"
        )

    existing_columns = [
        (
            F.col(quoted(source_fields[key].name))
            if key in source_fields
            else F.lit(None).cast(field.dataType)
        ).alias(field.name)
        for key, field in target_fields.items()
    ]
    return df.select(*existing_columns, *map(quoted, new_columns))
