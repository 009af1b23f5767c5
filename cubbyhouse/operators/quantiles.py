"""Exact quantiles for low-cardinality values, such as durations in days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_summary(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the total weight, weighted ``mean`` and named percentiles of ``value_col`` per key.

    Percentile p is the value at 1-based position ceil(p * n / 100) (nearest-rank method). The input has
    one row per key and value, so window size depends on cardinality, not on the number of observations.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum(weight_col).over(cumulative_window),
            "_all": F.sum(weight_col).over(group_window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col),
        (F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)).alias("mean"),
        *[
            F.min(
                when(col("_so_far") * 100 >= col("_all") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ],
    )
