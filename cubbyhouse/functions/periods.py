"""Column expressions for fiscal years, school years, quarters and weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_sub,
    expr,
    last_day,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    trunc,
    weekday,
)

# The months in which the fiscal year and the school year begin.
FISCAL_FIRST_MONTH = 4
SCHOOL_FIRST_MONTH = 9


def date_literal(day: date) -> Column:
    """Return a date literal that is exact for any year, regardless of the system calendar and time zone."""
    return expr(f"DATE'{day.isoformat()}'")


def year_start(day: Column, first_month: int) -> Column:
    """Return the first day of the year containing ``day``, for years that begin in ``first_month``."""
    return make_date(_starting_year(day, first_month), lit(first_month), lit(1))


def quarter_start(day: Column, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the first day of the quarter, counting quarters from ``first_month``."""
    return add_months(trunc(day, "month"), -pmod(month(day) - first_month, lit(3)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def month_start_on_or_after(day: Column) -> Column:
    """Return ``day`` if it is the first of a month, otherwise the first of the next month."""
    return date_add(last_day(date_sub(day, 1)), 1)


def fiscal_year(day: Column, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the fiscal year label, such as ``2020-2021``."""
    year = _starting_year(day, first_month)
    return concat(year.cast("string"), lit("-"), (year + 1).cast("string"))


def school_year(day: Column) -> Column:
    """Return the school year label (September to August), such as ``2019-2020``."""
    return fiscal_year(day, SCHOOL_FIRST_MONTH)


def fiscal_quarter(day: Column, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``, counting from ``first_month``."""
    return concat(lit("Q"), quarter(add_months(day, 1 - first_month)).cast("string"))


def _starting_year(day: Column, first_month: int) -> Column:
    return F.year(day) - (month(day) < first_month).cast("int")
