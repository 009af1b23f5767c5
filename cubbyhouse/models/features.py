"""Build feature vectors from SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, expr


def feature_vector(features: Mapping[str, str]) -> Column:
    """Return a vector column with one element per expression, in order. True maps to 1; false and null map to 0."""
    feature_cols = [
        expr(f"coalesce(CAST({expression} AS DOUBLE), 0)")
        for expression in features.values()
    ]
    return array_to_vector(array(*feature_cols)).alias("features")
