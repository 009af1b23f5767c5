"""Expand intervals into daily rows for a month-partitioned table, with a bounded row count per task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.relational import union_by_name

# Each task handles one *period* of this many months. Longer periods mean fewer segments to shuffle, but more files.
PERIOD_MONTHS = 6
# A period with more rows than this is split across tasks.
ROWS_PER_TASK = 1 << 25
# A period only justifies its own scan if it fills at least 1/SMALL_TERMS_PER_TASK of a task and 1/MAX_SCANS of the table.
SMALL_TERMS_PER_TASK, MAX_SCANS = 16, 64
# A partition that expands to too many rows is read by up to this many tasks, each keeping one hash bucket.
MAX_READERS = 16


def expand_for_write(
    intervals: DataFrame, days: DateRange, months: Collection[date] | None = None
) -> DataFrame:
    """Return ``days.expand(intervals)``, optionally limited to ``months``, with few months and bounded rows per task.

    Input size in bytes is a poor predictor of the expanded row count, so output rows are counted per period first.
    Large periods that are already well distributed are expanded without a shuffle. The remaining periods
    are repartitioned before expansion. The input is scanned twice and, without ``months``, again for each
    bucket of a large period, so it should be materialized.
    """
    segments = _split_by_period(intervals, days, months)
    segment_sizes = segments.select(
        _period_index().alias("term"),
        spark_partition_id().alias("task"),
        days.covered().alias("rows"),
    )
    partition_sizes = segment_sizes.groupBy("term", "task").agg(
        F.sum("rows").alias("rows")
    )
    period_stats = sorted(
        partition_sizes.groupBy("term").agg(F.sum("rows"), F.max("rows")).collect()
    )
    period_sizes = {period: row_count for period, row_count, _ in period_stats}
    min_scan_rows = max(
        ROWS_PER_TASK / SMALL_TERMS_PER_TASK, sum(period_sizes.values()) / MAX_SCANS
    )
    partition_row_limit = MAX_READERS * ROWS_PER_TASK
    balanced_periods = {
        period: max_rows
        for period, row_count, max_rows in period_stats
        if row_count >= min_scan_rows
        and max_rows <= min(partition_row_limit, row_count / 2)
    }
    if months is not None or not balanced_periods:
        return days.expand(_repartition_by_period(segments, period_sizes))

    num_partitions = intervals.rdd.getNumPartitions()
    dfs = [
        _resize_partitions(
            _clip_to_period(days.clip(intervals), period), num_partitions, max_rows
        )
        for period, max_rows in balanced_periods.items()
    ]
    if periods_to_shuffle := {
        period: row_count
        for period, row_count in period_sizes.items()
        if period not in balanced_periods
    }:
        dfs.append(
            _repartition_by_period(
                segments.filter(~_period_index().isin(*balanced_periods)),
                periods_to_shuffle,
            )
        )
    return days.expand(union_by_name(dfs))


def _resize_partitions(
    segments: DataFrame, num_partitions: int, most: int
) -> DataFrame:
    """Coalesce or split partitions without a shuffle. ``most`` is the largest partition's expanded row count."""
    if most <= ROWS_PER_TASK:
        # A union of single-partition inputs would collapse into one task, so keep at least two partitions per period.
        return segments.coalesce(max(2, ceil(num_partitions / (ROWS_PER_TASK // most))))
    num_buckets = ceil(most / ROWS_PER_TASK)
    return union_by_name(
        segments.filter(pmod(xxhash64(*segments.columns), num_buckets) == bucket)
        for bucket in range(num_buckets)
    )


def _clip_to_period(intervals: DataFrame, period: int) -> DataFrame:
    period_start, period_end = (
        expr(_month_start_sql(index * PERIOD_MONTHS)) for index in (period, period + 1)
    )
    return intervals.withColumns(
        {START: greatest(START, period_start), END: least(END, period_end)}
    )


def _period_index() -> Column:
    return expr(f"(12 * year({START}) + month({START}) - 1) DIV {PERIOD_MONTHS}")


def _split_by_period(
    intervals: DataFrame, days: DateRange, months: Collection[date] | None
) -> DataFrame:
    """Clip intervals to ``months``, splitting them only at the boundaries of periods and contiguous month ranges."""
    segments = days.cut_by_month(intervals, PERIOD_MONTHS).drop("month")
    if months is None:
        return segments
    if not months:
        return segments.limit(0)
    ranges_by_period: dict[int, list[list[int]]] = defaultdict(list)
    for month_index in sorted({12 * month.year + month.month - 1 for month in months}):
        month_ranges = ranges_by_period[month_index // PERIOD_MONTHS]
        if month_ranges and month_ranges[-1][1] == month_index:
            month_ranges[-1][1] += 1
        else:
            month_ranges.append([month_index, month_index + 1])

    def format_ranges(month_ranges: list[list[int]]) -> str:
        return ", ".join(
            f"array({_month_start_sql(start)}, {_month_start_sql(end)})"
            for start, end in month_ranges
        )

    map_entries = ", ".join(
        f"{period}L, array({format_ranges(month_ranges)})"
        for period, month_ranges in ranges_by_period.items()
    )
    exploded = segments.withColumn(
        "_run", explode(expr(f"map({map_entries})")[_period_index()])
    )
    clipped_bounds = {
        START: greatest(START, col("_run")[0]),
        END: least(END, col("_run")[1]),
    }
    return exploded.withColumns(clipped_bounds).filter(f"{START} < {END}").drop("_run")


def _month_start_sql(month_index: int) -> str:
    return f"make_date({month_index // 12}, {month_index % 12 + 1}, 1)"


def _repartition_by_period(
    segments: DataFrame, period_sizes: Mapping[int, int]
) -> DataFrame:
    """Shuffle each period's segments into as many partitions as its row count in ``period_sizes`` requires."""
    if not period_sizes:
        return segments
    partition_counts = {
        period: ceil(row_count / ROWS_PER_TASK)
        for period, row_count in sorted(period_sizes.items())
    }
    offsets = accumulate(partition_counts.values(), initial=0)
    map_entries = ", ".join(
        f"{period}L, array({offset}, {partition_counts[period]})"
        for period, offset in zip(partition_counts, offsets)
    )
    offset_and_count = expr(f"map({map_entries})")[_period_index()]
    partition_id = offset_and_count[0] + pmod(
        F.hash(*segments.columns), offset_and_count[1]
    )
    return segments.repartitionById(sum(partition_counts.values()), partition_id)
