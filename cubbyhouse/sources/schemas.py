"""Define and validate table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or mistyped in ``actual_schema``."""
    types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
