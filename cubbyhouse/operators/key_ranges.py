"""Cover a set of integer keys with a few ranges for Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, expr, lit, shiftright

# Inclusive (min, max) key bounds.
Range = tuple[int, int]

# Maximum number of key buckets to collect to the driver. Buckets are widened until they fit.
MAX_CELLS = 1 << 14
# Above this many ranges, the generated method is too long for the JIT compiler.
MAX_FUSED_RANGES = 32


def build_range_filter(keys_df: DataFrame, key: str, max_ranges: int) -> Column:
    """Build a filter of at most ``max_ranges`` ranges matching every ``key`` in ``keys_df``, with few false positives."""
    for shift in range(0, 64, 4):
        bucket_stats = keys_df.groupBy(shiftright(col(key).cast("long"), shift)).agg(
            F.min(key), F.max(key)
        )
        buckets = [(low, high) for _, low, high in bucket_stats.take(MAX_CELLS + 1)]
        if len(buckets) <= MAX_CELLS:
            break
    ranges = merge_closest_ranges(
        sorted(bucket for bucket in buckets if bucket != (None, None)), max_ranges
    )
    predicates = [f"{key} IS NULL"] if (None, None) in buckets else []
    if ranges:
        predicates.append(
            f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L AND {_build_range_predicate(key, ranges)}"
        )
    condition = expr(" OR ".join(predicates) or "false")
    # A lambda excludes the filter from whole-stage codegen, which lets Spark split the generated code.
    return (
        condition & exists(array(key), lambda _: lit(True))
        if len(ranges) > MAX_FUSED_RANGES
        else condition
    )


def merge_closest_ranges(ranges: Sequence[Range], limit: int) -> list[Range]:
    """Merge sorted, disjoint ranges into at most ``limit`` ranges, preserving the widest gaps."""
    gaps = {
        index: current[0] - previous[1]
        for index, (previous, current) in enumerate(pairwise(ranges), 1)
    }
    split_points = sorted(
        index for index in nlargest(limit - 1, gaps, key=gaps.get) if gaps[index] > 1
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *split_points, len(ranges)])
        if start < end
    ]


def _build_range_predicate(key: str, ranges: Sequence[Range]) -> str:
    """Express a binary search as AND/OR predicates, which push down to Parquet and need few comparisons per row."""
    if len(ranges) == 1:
        return "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_predicate = (
        f"{key} <= {lower[-1][1]}L AND {_build_range_predicate(key, lower)}"
    )
    return f"({lower_predicate} OR {key} >= {upper[0][0]}L AND {_build_range_predicate(key, upper)})"
