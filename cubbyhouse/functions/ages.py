"""Age calculations using calendar arithmetic. Someone born on 29 February turns one on 1 March."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    floor,
    month,
    when,
    year,
)


def age_in_months(birthdate: Column, day: Column) -> Column:
    """Return the age in completed months on ``day``, or null if the birthdate is null or after ``day``."""
    months = 12 * (year(day) - year(birthdate)) + month(day) - month(birthdate)
    partial_month = (dayofmonth(day) < dayofmonth(birthdate)).cast("int")
    return when(birthdate <= day, months - partial_month)


def age_in_years(birthdate: Column, day: Column) -> Column:
    """Return the age in completed years on ``day``, or null if the birthdate is null or after ``day``."""
    return months_to_years(age_in_months(birthdate, day))


def months_to_years(months: Column) -> Column:
    """Convert an age in months to completed years."""
    return floor(months / 12).cast("int")


def date_at_age(birthdate: Column, months: Column) -> Column:
    """Return the first date on which ``age_in_months`` equals ``months``."""
    anniversary = add_months(birthdate, months)
    month_too_short = dayofmonth(anniversary) < dayofmonth(birthdate)
    return date_add(anniversary, month_too_short.cast("int"))
