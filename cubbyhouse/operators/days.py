"""Reporting date ranges and helpers for expanding intervals to one row per day.

An *interval* is a row that is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
A null ``valid_to`` means the interval is open-ended.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    months_between,
    sequence,
    trunc,
)

from cubbyhouse.functions.periods import date_literal, month_start_on_or_after

START = "valid_from"
END = "valid_to"


@dataclass(frozen=True)
class DateRange:
    """The dates from ``first`` to ``last`` inclusive, restricted to month starts if ``monthly`` is set."""

    first: date = date.min
    last: date = date.max
    monthly: bool = False

    @property
    def month_starts(self) -> DateRange:
        """This range restricted to the first day of each month."""
        return replace(self, monthly=True)

    def includes(self, other: DateRange) -> bool:
        """Return whether this range fully contains ``other``."""
        return (
            self.first <= other.first
            and other.last <= self.last
            and (other.monthly or not self.monthly)
        )

    def holds(self, day: Column) -> Column:
        """Return a predicate that is true when ``day`` is in this range."""
        in_bounds = day.between(date_literal(self.first), date_literal(self.last))
        return in_bounds & (dayofmonth(day) == 1) if self.monthly else in_bounds

    def snap(self, day: Column) -> Column:
        """Clamp ``day`` to at least ``first``, then round it up to a month start if the range is monthly."""
        clamped = greatest(day, date_literal(self.first))
        return month_start_on_or_after(clamped) if self.monthly else clamped

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per date in the range, in the column ``date``."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        dates = offsets.select(
            date_add(date_literal(self.first), col("id").cast("int")).alias("date")
        )
        return dates.filter(self.holds(col("date")))

    def throughout(self, df: DataFrame) -> DataFrame:
        """Convert each row to an interval that spans the entire range."""
        return df.withColumns({START: date_literal(self.first), END: self._end()})

    def clip(self, intervals: DataFrame) -> DataFrame:
        """Clip intervals to this range and drop those that cover none of its dates.

        For a monthly range both bounds are rounded up to a month start, so intervals that cover
        consecutive month starts are adjacent, just like those that cover consecutive days.
        """
        start = self.snap(col(START))
        end = self.snap(least(END, self._end()))
        return intervals.withColumns({START: start, END: end}).filter(
            f"{START} < {END}"
        )

    def covered(self) -> Column:
        """Return the number of dates in this range that a clipped interval covers."""
        return (
            months_between(END, START).cast("int")
            if self.monthly
            else datediff(END, START)
        )

    def expand(self, intervals: DataFrame) -> DataFrame:
        """Explode each interval to one row per covered date, replacing its bounds with ``date``."""
        add_offset = add_months if self.monthly else date_add
        exploded = self.clip(intervals).withColumn(
            "_step", explode(sequence(lit(0), self.covered() - 1))
        )
        return exploded.select(
            add_offset(START, "_step").alias("date"), *attribute_columns(intervals)
        )

    def cut_by_month(
        self, intervals: DataFrame, months_per_period: int = 1
    ) -> DataFrame:
        """Clip intervals, split them at month boundaries and add ``month``, the first day of each period.

        Set ``months_per_period``, which must divide 12, to split each year into longer periods.
        """
        first_month = trunc(START, "month")
        last_month = trunc(date_sub(END, 1), "month")
        if months_per_period > 1:
            first_month = add_months(
                first_month, -((month(START) - 1) % months_per_period)
            )
        offsets = sequence(
            lit(0),
            months_between(last_month, first_month).cast("int"),
            lit(months_per_period),
        )
        period_start = add_months(first_month, "month")
        segments = self.clip(intervals).withColumn("month", explode(offsets))
        return segments.withColumns(
            {
                "month": period_start,
                START: greatest(START, period_start),
                END: least(END, add_months(period_start, months_per_period)),
            }
        )

    def _end(self) -> Column:
        return date_add(date_literal(self.last), 1)


def attribute_columns(intervals: DataFrame) -> list[str]:
    """Return all column names except the interval bounds."""
    return [name for name in intervals.columns if name not in (START, END)]


def events_to_intervals(events: DataFrame, date_col: str) -> DataFrame:
    """Convert events to one-day intervals so that they can be combined with other intervals."""
    return events.withColumns({START: col(date_col), END: date_add(date_col, 1)}).drop(
        date_col
    )


def inclusive_date_columns() -> list[Column]:
    """Return the interval bounds as the inclusive ``first_day`` and ``last_day`` that consumers expect."""
    return [col(START).alias("first_day"), date_sub(END, 1).alias("last_day")]
