"""Split intervals where a person's age changes, so that age can be used as a grouping key.

Input intervals must have a ``birthdate`` column and non-null bounds.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from cubbyhouse.functions.ages import age_in_months, date_at_age
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.timelines import resolve_overlaps_by_rank

# Upper bound on the number of months between any two dates.
MAX_AGE_MONTHS = 12 * 10_000


@dataclass(frozen=True)
class AgeBands:
    """A step function from age in months to an age band, where ``bands[i]`` starts at ``edges[i]``."""

    edges: tuple[int, ...]
    bands: tuple[int | None, ...]

    @classmethod
    def from_ranges(cls, ranges_df: DataFrame) -> AgeBands:
        """Build from ``(band, from_month, to_month)`` rows. Where ranges overlap, the lowest band takes precedence.

        Overlaps are resolved in Spark on a timeline with one day per month, so only the edges are collected.
        """

        def month_to_date(month_col: str) -> Column:
            return date_from_unix_date(
                greatest(least(month_col, lit(MAX_AGE_MONTHS)), lit(0))
            )

        bounds = {START: month_to_date("from_month"), END: month_to_date("to_month")}
        intervals_df = (
            ranges_df.filter("from_month IS NOT NULL")
            .withColumns(bounds)
            .select("band", *bounds)
        )
        resolved_rows = (
            resolve_overlaps_by_rank(intervals_df, [], ["band"])
            .select("band", *map(unix_date, bounds))
            .collect()
        )
        gaps = {0: None} | {
            high: None for *_, high in resolved_rows if high < MAX_AGE_MONTHS
        }
        return cls(
            *zip(
                *sorted((gaps | {low: band for band, low, _ in resolved_rows}).items())
            )
        )

    def of(self, months: Column) -> Column:
        """Return the band for an age in months, or null if the age is null or outside all bands."""
        return self._band(self._step(months))

    def split(self, intervals_df: DataFrame, output_col: str = "age_band") -> DataFrame:
        """Split intervals at the band edges and add each segment's band as ``output_col``."""
        edges = _array_literal(self.edges, "int")
        segments_df = _split(
            intervals_df, output_col, self._step, lambda step: get(edges, step)
        )
        return segments_df.withColumn(output_col, self._band(col(output_col)))

    def _step(self, months: Column) -> Column:
        step_by_month = [
            bisect_right(self.edges, month) - 1 for month in range(self.edges[-1])
        ]
        step_lookup = get(_array_literal(step_by_month, "int"), months)
        return when(months >= self.edges[-1], len(self.edges) - 1).otherwise(
            step_lookup
        )

    def _band(self, step: Column) -> Column:
        return get(_array_literal(self.bands, "bigint"), step)


def split_by_age(
    intervals_df: DataFrame, output_col: str = "age", months_per_step: int = 12
) -> DataFrame:
    """Split intervals where the age changes and add the age in units of ``months_per_step`` (years by default).

    The age is null before birth and when the birthdate is unknown.
    """
    return _split(
        intervals_df,
        output_col,
        lambda months: (months / months_per_step).cast("int"),
        lambda step: step * months_per_step,
    )


def _array_literal(values: Sequence[int | None], element_type: str) -> Column:
    """Build an array literal whose size in plan nodes does not grow with its length."""
    return F.split(lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


def _split(
    intervals_df: DataFrame,
    output_col: str,
    months_to_step: Callable[[Column], Column],
    step_to_months: Callable[[Column], Column],
) -> DataFrame:
    """Split intervals wherever the age step given by ``months_to_step`` changes. Step -1 represents a null age."""
    birthdate = col("birthdate")
    step = col("_step")
    bounds = {"_first": col(START), "_last": date_sub(END, 1)}
    segments_df = (
        intervals_df.withColumns(
            {bound: age_in_months(birthdate, day) for bound, day in bounds.items()}
        )
        .withColumns(
            {bound: coalesce(months_to_step(col(bound)), lit(-1)) for bound in bounds}
        )
        .withColumn("_step", explode(sequence("_first", "_last")))
    )
    start = when(
        step > col("_first"), date_at_age(birthdate, step_to_months(step))
    ).otherwise(col(START))
    end = when(
        step < col("_last"), date_at_age(birthdate, step_to_months(step + 1))
    ).otherwise(col(END))
    return segments_df.withColumns(
        {START: start, END: end, output_col: when(step >= 0, step)}
    ).drop("_step", *bounds)
