"""Time-series aggregations computed from interval boundaries instead of daily rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
)

from cubbyhouse.operators.days import END, START, DateRange, attribute_columns
from cubbyhouse.operators.relational import SIGN_COLUMN, coalesce_zero, union_by_name
from cubbyhouse.operators.timelines import timeline_window, merge_adjacent_intervals


def aggregate_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    days: DateRange,
    sum_cols: Sequence[str] = (),
    count: str | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Return a timeline per key with the sums of ``sum_cols`` and the ``count`` of active intervals.

    Expanded to days, the result matches a group-by over one row per interval and day: null keys form
    a group, days with no active interval produce no row, and an all-null sum is null. However, each
    interval emits only two deltas regardless of its length. These are pre-aggregated before the shuffle,
    so the running sum sees at most one row per key and day. With ``clustered``, the running sum is
    range-partitioned by key, as required for stored tables.
    """
    nullable_cols = [name for name in sum_cols if intervals.schema[name].nullable]
    delta_exprs = {
        "_in_force": "_sign",
        **{name: f"_sign * coalesce({name}, 0)" for name in sum_cols},
        **{f"_known_{name}": f"IF({name} IS NULL, 0, _sign)" for name in nullable_cols},
    }
    deltas = (
        days.clip(intervals)
        .withColumn("_sign", explode(lit([1, -1])))
        .groupBy(*keys, expr(f"IF(_sign > 0, {START}, {END})").alias(START))
        .agg(
            *[
                expr(f"sum({delta_expr})").alias(name)
                for name, delta_expr in delta_exprs.items()
            ]
        )
        .filter(" OR ".join(f"{name} != 0" for name in delta_exprs))
    )
    if clustered and keys:
        deltas = deltas.repartitionByRange(*keys)
    window = timeline_window(keys)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = deltas.select(
        *keys,
        START,
        lead(START).over(window).alias(END),
        *[F.sum(name).over(cumulative_window).alias(name) for name in delta_exprs],
    )
    return running_totals.filter("_in_force > 0").selectExpr(
        *keys,
        START,
        END,
        *[
            (
                f"IF(_known_{name} > 0, {name}, NULL) AS {name}"
                if name in nullable_cols
                else name
            )
            for name in sum_cols
        ],
        *([f"_in_force AS {count}"] if count else []),
    )


def net_signed_intervals(changes: DataFrame) -> DataFrame:
    """Sum signed intervals and drop the days on which they net to zero."""
    return aggregate_intervals(
        changes,
        attribute_columns(changes.drop(SIGN_COLUMN)),
        DateRange(),
        [SIGN_COLUMN],
    ).filter(col(SIGN_COLUMN) != 0)


def compute_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the contiguous periods per key in which at least one interval is active."""
    return merge_adjacent_intervals(
        aggregate_intervals(intervals, keys, DateRange()), keys
    )


def drill_across(
    tables: Sequence[DataFrame], keys: Sequence[str], days: DateRange
) -> DataFrame:
    """Combine the measures of interval tables with different grains, filling missing values with 0.

    Every column other than the keys and interval bounds is a measure. The tables are unioned and
    aggregated instead of joined, which avoids join fan-out.
    """
    unioned = union_by_name(tables)
    measures = [name for name in attribute_columns(unioned) if name not in keys]
    return aggregate_intervals(
        unioned.withColumns({name: coalesce_zero(name) for name in measures}),
        keys,
        days,
        measures,
    )


def densify_counts(
    intervals: DataFrame, members: DataFrame, key: str, days: DateRange, count: str
) -> DataFrame:
    """Return a zero-filled timeline of counts over all of ``days`` for exactly the keys in ``members``."""
    counts = intervals.select(key, START, END, lit(1).alias(count))
    spine = days.throughout(members.select(key, lit(1).alias("_listed")))
    return (
        drill_across([counts, spine], [key], days).filter("_listed > 0").drop("_listed")
    )


def pivot_interval_counts(
    intervals: DataFrame,
    keys: Sequence[str],
    days: DateRange,
    pivot_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot on ``pivot_col``, returning a timeline per key with a count column for each of ``pivot_values``."""
    indicators = {
        name: col(pivot_col).eqNullSafe(name).cast("int") for name in pivot_values
    }
    return aggregate_intervals(
        intervals.withColumns(indicators), keys, days, pivot_values
    )


def compute_monthly_balance(
    intervals: DataFrame,
    keys: Sequence[str],
    days: DateRange,
    flow_types: Sequence[str],
) -> DataFrame:
    """Return the ``opening`` balance, count of each flow type and ``closing`` balance per key and ``month_start``.

    The intervals must be clipped to ``days``, which are month starts. Their ``entry`` and ``exit`` columns
    each hold one of ``flow_types``. The last month start has no closing balance yet and is omitted.
    """
    # Flows and the closing balance are observed at the next month start, so shift them back one month.
    start, end = col(START), col(END)
    shifted_start = add_months(start, -1)
    shifted_end = add_months(end, -1)
    components = [
        (lit("opening"), start, end),
        (col("entry"), shifted_start, start),
        (col("exit"), shifted_end, end),
        (lit("closing"), shifted_start, shifted_end),
    ]
    structs = [
        struct(kind.alias("kind"), start_col.alias(START), end_col.alias(END))
        for kind, start_col, end_col in components
    ]
    entries = intervals.select(*keys, inline(array(*structs)))
    balance = days.expand(
        pivot_interval_counts(
            entries, keys, days, "kind", ["opening", *flow_types, "closing"]
        )
    )
    return balance.filter(days.holds(add_months("date", 1))).withColumnRenamed(
        "date", "month_start"
    )
