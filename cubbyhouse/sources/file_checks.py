"""Validate that every file in a Parquet folder has the expected columns.

Spark fills a column that is missing from a file with nulls, but a null end date means "still open".
Each column therefore gets a *sentinel* default instead, a value that never occurs in real data. The
search for sentinels is a distributed job that reads little more than the footers of valid files,
because their column statistics rule those values out.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from cubbyhouse.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    SchemaError,
    validate_schema,
)

MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854770913L",
    INT: "-2147480913",
    TEXT: "'\x01no such column'",
    DATE: "DATE'1583-07-19'",
    TIMESTAMP: "TIMESTAMP_NTZ'1583-07-19 03:07:19.000913'",
}


def validate_file_schemas(
    spark: SparkSession, feed_name: str, folder: str, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` if any file has a missing or mistyped column."""
    try:
        merged_schema = spark.read.option("mergeSchema", "true").parquet(folder).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{feed_name}: the files in {folder} differ in the type of a column"
        ) from error
    validate_schema(feed_name, merged_schema, expected_schema)

    df = spark.read.schema(add_sentinel_defaults(expected_schema)).parquet(folder)
    flagged_df = (
        df.filter(" OR ".join(map(_is_sentinel_sql, expected_schema)))
        .select("_metadata.file_path")
        .distinct()
    )
    for (path,) in flagged_df.select(
        url_decode(replace("file_path", lit("+"), lit("%2B")))
    ).toLocalIterator():
        validate_schema(
            f"{feed_name} in {path}", spark.read.parquet(path).schema, expected_schema
        )


def add_sentinel_defaults(schema: StructType) -> StructType:
    """Return ``schema`` with defaults, so that a column missing from a file is read as its sentinel value."""
    defaults = [
        {"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[field.dataType]} for field in schema
    ]
    return StructType(
        [
            StructField(field.name, field.dataType, True, meta)
            for field, meta in zip(schema, defaults)
        ]
    )


def fail_on_sentinels(df: DataFrame, feed_name: str) -> DataFrame:
    """Make the job or stream fail at the first sentinel in ``df``, which was read with ``add_sentinel_defaults``."""
    errors = [
        when(expr(_is_sentinel_sql(field)), f"{feed_name}: {field.name} is missing")
        for field in df.schema
    ]
    first_error = coalesce(*errors)
    valid_df = df.filter(
        when(first_error.isNull(), True).otherwise(raise_error(first_error))
    )
    # Replace the column metadata so that the sentinel defaults do not propagate to downstream tables.
    return valid_df.select(
        *[
            col(column).alias(column, metadata={"checked": True})
            for column in df.columns
        ]
    )


def _is_sentinel_sql(field: StructField) -> str:
    return f"{field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]}"
