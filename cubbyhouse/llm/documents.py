"""Helpers for reading documents, adding join keys and restoring the input schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# Content hash columns: the first 128 bits of the text's SHA-256.
TEXT_KEY = ["version", "check"]
# Document join key that works even with null or duplicate ids. Rows with the same id and text share a key.
KEY = ["row_id", *TEXT_KEY]


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns, ``doc_id``, non-null ``text`` and a ``rest`` struct for ``restore_columns``.

    The input columns are nested in ``rest`` so their names cannot collide with an operator's columns.
    ``doc_id`` may have any type: integral ids are used directly as ``row_id``, and others are hashed.
    """
    text, doc_id = text_or_empty(), col("doc_id")
    has_integral_id = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    hash_halves = [
        conv(substring(sha2(text, 256), start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]
    return docs.select(
        coalesce(
            doc_id.cast("long") if has_integral_id else xxhash64(doc_id), xxhash64(text)
        ).alias("row_id"),
        # Make the key non-nullable so Spark does not recompute it for a join's null check.
        *[
            coalesce(half, lit(0)).alias(name)
            for half, name in zip(hash_halves, TEXT_KEY)
        ],
        "doc_id",
        text.alias("text"),
        struct("*").withField("text", when(col("text").isNotNull(), "")).alias("rest"),
    )


def restore_columns(keyed_docs: DataFrame, changed: Column) -> DataFrame:
    """Restore the original columns after ``with_document_key``, using the current ``text``.

    If the input had an ``n_chars`` column, it is recomputed for rows where ``changed`` is true.
    """
    document = col("rest").withField(
        "text", when(col("rest.text").isNotNull(), col("text"))
    )
    original_schema = keyed_docs.schema["rest"].dataType
    if "n_chars" in original_schema.names:
        length = F.length("text").cast(original_schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(changed, length).otherwise(col("rest.n_chars"))
        )
    return keyed_docs.select(document.alias("document")).select("document.*")
