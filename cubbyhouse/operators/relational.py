"""Relational helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, row_number, struct

# Sign of a row in a change set: 1 for an insert, -1 for a delete.
SIGN_COLUMN = "_change"
# Target number of rows per partition when repartitioning by key.
ROWS_PER_GATHERING = 1 << 17


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using partial aggregation before the shuffle.

    The ordering columns must not be null, and tied rows must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Unlike a struct, plain columns support hash aggregation and column pruning.
        latest = df.groupBy(*keys).agg(
            *[max_by(name, order_by[0]).alias(name) for name in value_cols]
        )
        return latest.select(*df.columns)
    row_struct = struct(
        *order_by, *[name for name in value_cols if name not in order_by]
    )
    latest = df.groupBy(*keys).agg(F.max(row_struct).alias("_row"))
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no task receives all of a large group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= count)


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], most: int
) -> DataFrame | None:
    """Repartition ``df`` by ``keys``, or return None if any key has more than ``most`` rows.

    The input should be materialized: it is counted eagerly so that more rows produce more partitions
    instead of larger ones. Aggregations and windows whose keys include ``keys`` need no further shuffle.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total_rows, max_key_rows = key_counts.agg(
        coalesce_zero(F.sum("_rows")), coalesce_zero(F.max("_rows"))
    ).first()
    if max_key_rows > most:
        return None
    if not keys:
        return df
    num_partitions = ceil(total_rows / ROWS_PER_GATHERING)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Neither side can reuse an existing partitioning for null-safe join keys. This lets adaptive query
    execution (AQE) split a hot key when rows are joined to their own per-key aggregate.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if ``key`` occurs in ``members``, otherwise 0. The join never duplicates rows."""
    member_keys = members.select(key).dropna().distinct().withColumn(flag_col, lit(1))
    return join_null_safe(df, member_keys, [key], "left").withColumn(
        flag_col, coalesce_zero(flag_col)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def signed(df: DataFrame, sign: int) -> DataFrame:
    """Mark all rows as inserts (``sign`` is 1) or deletes (``sign`` is -1)."""
    return df.withColumn(SIGN_COLUMN, lit(sign))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that cancel out. Nulls compare as equal."""
    net_changes = changes.groupBy(*changes.drop(SIGN_COLUMN).columns).agg(
        F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN)
    )
    return net_changes.filter(col(SIGN_COLUMN) != 0)


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the change set that transforms ``old`` into ``new``."""
    return consolidate_changes(signed(old, -1).unionByName(signed(new, 1)))


def coalesce_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
