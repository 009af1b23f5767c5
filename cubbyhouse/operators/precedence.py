"""Count the better-ranked intervals active on a given date without joining every query to every interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit

from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.ordering import assign_range_slices, running_sum
from cubbyhouse.operators.relational import union_by_name


def count_ahead(
    queries: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    date_col: str,
    days: DateRange,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of intervals with the same key and a lower rank active on the query's date.

    Queries must be distinct and dated within ``days``. Each interval emits a +1 delta at its start and
    a -1 delta at its exclusive end, so the result is the sum of lower-ranked deltas up to the query date.
    That date prefix is decomposed into aligned blocks of 1, 2, 4, ... days, one per set bit of its
    length, as in a Fenwick tree. Dates are irrelevant within a block, so one running sum in rank order
    answers all of the block's queries. Each row belongs to at most log2(days) blocks.
    """
    first_date = date_literal(days.first)
    deltas = (
        days.clip(intervals)
        .withColumn("_change", explode(lit([1, -1])))
        .select(
            *keys,
            rank_col,
            "_change",
            datediff(expr(f"IF(_change > 0, {START}, {END})"), first_date).alias("_at"),
        )
    )
    query_events = queries.withColumns(
        {"_change": lit(0), "_at": datediff(date_col, first_date) + 1}
    )
    # Sort queries before deltas of equal rank so that only strictly lower ranks are counted.
    order_by = [rank_col, "_is_change"]
    events = assign_range_slices(
        union_by_name([query_events, deltas]).withColumn(
            "_is_change", col("_change") != 0
        ),
        [*keys, *order_by],
    )

    # A delta precedes a query if and only if it has a 0 at the highest bit where their day offsets differ.
    num_levels = ((days.last - days.first).days + 1).bit_length()
    block_events = (
        events.withColumn("_level", explode(lit(list(range(num_levels)))))
        .filter("(getbit(_at, _level) = 0) = _is_change")
        .withColumn("_block", expr("shiftleft(shiftright(_at, _level) | 1, _level)"))
    )
    block_sums = running_sum(
        block_events, [*keys, "_block"], order_by, col("_change"), output_col
    )
    return (
        block_sums.filter("NOT _is_change")
        .groupBy(*queries.columns)
        .agg(F.sum(output_col).alias(output_col))
    )
