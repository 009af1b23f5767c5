"""Temporal joins implemented as binned range joins.

Both joins add a date bin to the join key. Each row is then compared only with nearby intervals, a hot
key is spread across its bins, and each side gets its own shuffle, which adaptive query execution (AQE)
needs in order to split a bin that is still skewed. Null keys match each other.
A join without keys has only a few bins, so its rows are also salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    sequence,
)

from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import END, START, DateRange

BLOCK_DAYS = 512


def overlap_join(
    intervals: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    days: DateRange,
    how: str = "inner",
) -> DataFrame:
    """Intersect each interval with its key's timeline, returning one row per overlap with both sides' columns.

    Bounds must not be null. ``days`` is only a binning hint for where most dates fall. For a left join the
    timeline must have no gaps (see ``fill_gaps``); intervals with an unmatched key are then kept whole.
    """
    overlap_condition = f"{START} < _other_{END} AND _other_{START} < {END}"
    joined = _binned_range_join(
        _explode_to_bins(intervals, days), timeline, keys, days, overlap_condition, how
    )
    intersections = joined.withColumns(
        {START: greatest(START, f"_other_{START}"), END: least(END, f"_other_{END}")}
    )
    # A pair matches in every bin that both cover. Deduplicate by keeping the bin where the overlap starts.
    deduplicated = intersections.filter(
        _get_bin_index(col(START), days) == col("_block")
    )
    return deduplicated.drop("_block", f"_other_{START}", f"_other_{END}")


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    date_col: str,
    days: DateRange,
) -> DataFrame:
    """Add the timeline attributes valid as of each row's ``date_col``, or nulls. No row is dropped or duplicated.

    ``days`` is only a binning hint. Dates outside it and open-ended intervals still match correctly.
    """
    as_of_condition = f"_other_{START} <= {date_col} AND (_other_{END} IS NULL OR {date_col} < _other_{END})"
    binned = df.withColumn("_block", _get_bin_index(col(date_col), days))
    joined = _binned_range_join(binned, timeline, keys, days, as_of_condition, "left")
    return joined.drop("_block", f"_other_{START}", f"_other_{END}")


def _get_bin_index(day: Column, days: DateRange) -> Column:
    """Return the bin index of ``day``. Dates before ``days`` map to the first bin; later dates and null to the last."""
    first_date = date_literal(days.first)
    clamped = greatest(least(day, date_literal(days.last)), first_date)
    return (datediff(clamped, first_date) / BLOCK_DAYS).cast("int")


def _explode_to_bins(intervals: DataFrame, days: DateRange) -> DataFrame:
    bins = sequence(
        _get_bin_index(col(START), days), _get_bin_index(date_sub(END, 1), days)
    )
    return intervals.withColumn("_block", explode(bins))


def _binned_range_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    days: DateRange,
    condition: str,
    how: str,
) -> DataFrame:
    if not keys:
        # A single timeline has at most one interval per day, so it is cheap to replicate for every salt value.
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = df.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _lane")
        replicated = timeline.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _lane"
        )
        return _binned_range_join(
            salted, replicated, ["_lane"], days, condition, how
        ).drop("_lane")
    join_keys = [*keys, "_block"]
    right = _explode_to_bins(timeline, days).withColumnsRenamed(
        {name: f"_other_{name}" for name in [*join_keys, START, END]}
    )
    key_conditions = [f"{name} <=> _other_{name}" for name in join_keys]
    joined = df.join(right, expr(" AND ".join([*key_conditions, condition])), how)
    return joined.drop(*[f"_other_{name}" for name in join_keys])
