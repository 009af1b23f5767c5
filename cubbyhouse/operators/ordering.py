"""Row numbers, running sums and next-row lookups for groups that are too large for one task.

``assign_range_slices`` range-partitions the rows into evenly sized slices. The other functions work
within each slice and exchange only one summary row per slice, so no window holds an entire group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, spark_partition_id, struct

from cubbyhouse.operators.relational import join_null_safe
from cubbyhouse.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add a slice id that is non-decreasing in that order.

    Range boundaries are sampled, so the result is materialized to give every downstream read and
    task retry the same slices. It can safely be filtered, joined or exploded afterwards.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def running_sum(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` per group, including the current row.

    Within a group, ``order_by`` must be consistent with the slice order. ``total`` names an optional
    column for the group total.
    """
    return running_sums(
        sliced_df,
        keys,
        order_by,
        {output_col: value},
        {output_col: total} if total else None,
    )


def running_sums(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    total_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``running_sum`` for several named ``values`` in one pass. ``total_cols`` names their group totals."""
    slice_sums = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    group_window = cross_slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {name: f"_carried_{name}" for name in values}
    slice_offsets = slice_sums.select(
        *keys,
        SLICE_COLUMN,
        *[
            (F.sum(name).over(cross_slice_window) - col(name)).alias(offset_cols[name])
            for name in values
        ],
        *[
            F.sum(name).over(group_window).alias(total_col)
            for name, total_col in (total_cols or {}).items()
        ],
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = sliced_df.withColumns(
        {name: F.sum(value).over(slice_window) for name, value in values.items()}
    )
    joined = join_null_safe(partial_sums, slice_offsets, [*keys, SLICE_COLUMN])
    return joined.withColumns(
        {name: col(name) + col(offset_cols[name]) for name in values}
    ).drop(*offset_cols.values())


def with_row_number(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the 1-based row number per group. ``total`` names an optional group size column."""
    return running_sum(sliced_df, keys, order_by, lit(1), output_col, total)


def with_next_row(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with the ``order_by`` and ``value_cols`` of the group's next row, or null if none.

    The input must have been sliced by ``keys`` followed by ``order_by``.
    """
    row_struct = struct(*keys, *order_by, *value_cols)
    slice_heads = sliced_df.groupBy(SLICE_COLUMN).agg(F.min(row_struct).alias("_head"))
    next_heads = slice_heads.select(
        SLICE_COLUMN,
        lead("_head").over(Window.orderBy(SLICE_COLUMN)).alias("_following"),
    )
    boundary_rows = next_heads.select(
        SLICE_COLUMN, "_following", *[f"_following.{key}" for key in keys]
    )
    with_lead = sliced_df.withColumn(
        "next",
        lead(row_struct).over(
            Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
        ),
    )
    joined = join_null_safe(with_lead, boundary_rows, [*keys, SLICE_COLUMN], "left")
    return joined.withColumn("next", coalesce("next", "_following")).drop("_following")


def number_by_first_appearance(
    df: DataFrame, value_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, numbering the distinct values of ``value_col`` from 1 by first appearance in ``order_by``."""
    first_occurrences = assign_range_slices(
        df.groupBy(value_col).agg(F.min(struct(*order_by)).alias("_first")), ["_first"]
    )
    value_numbers = with_row_number(
        first_occurrences, [], ["_first"], output_col
    ).select(value_col, output_col)
    return join_null_safe(df, value_numbers, [value_col])
