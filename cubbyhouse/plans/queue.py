"""Waiting list metrics over time. Each waiting child is counted under the first choice of one application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year

from cubbyhouse.functions.ages import age_in_years, months_to_years
from cubbyhouse.operators.ageing import split_by_age
from cubbyhouse.plans.applications import deduplicate_privileges
from cubbyhouse.plans.ledgers import count_children_by
from cubbyhouse.plans.register import Register

STATUS_KEYS = ("unit_id", "age_band", "status")
PREFERRED_START = ("pref_year", "pref_month")


def detail(register: Register) -> DataFrame:
    """Return waiting spells with ages and a privilege flag, split wherever the age in months changes."""
    spells = _add_age_at_filing(
        register, register.with_privilege(register.days.clip(register.waiting))
    )
    return split_by_age(spells, "age_months", months_per_step=1).withColumn(
        "age", months_to_years(col("age_months"))
    )


@count_children_by("unit_id", *PREFERRED_START, "age")
def by_preferred_start(register: Register) -> DataFrame:
    """Count waiting children by kindergarten, preferred start month and age."""
    return _add_preferred_start(register.with_age(register.waiting))


@count_children_by(*STATUS_KEYS)
def by_status(register: Register) -> DataFrame:
    """Count waiting children by kindergarten, age band and status."""
    return register.with_age_band(register.waiting_by_status)


@count_children_by(*STATUS_KEYS, *PREFERRED_START)
def by_status_and_preferred_start(register: Register) -> DataFrame:
    """Count waiting children by kindergarten, age band, status and preferred start month."""
    return _add_preferred_start(register.with_age_band(register.waiting_by_status))


@count_children_by("unit_id", "age_at_filing")
def by_age_at_filing(register: Register) -> DataFrame:
    """Count waiting children by kindergarten and age on the application's filing date."""
    return _add_age_at_filing(register, register.waiting)


@count_children_by("unit_id", "priv_status")
def by_privilege(register: Register) -> DataFrame:
    """Count waiting children by kindergarten and privilege flag."""
    return register.with_privilege(register.waiting)


def expand_by_wish(register: Register) -> DataFrame:
    """Return one row per waiting spell and kindergarten listed on the application, at any priority."""
    wishes = register.distinct_wishes.drop("priority")
    return register.waiting.drop("unit_id").join(wishes, "application_id")


@count_children_by("unit_id")
def by_wished_unit(register: Register) -> DataFrame:
    """Count waiting children by listed kindergarten. Daily totals can count a child more than once."""
    return expand_by_wish(register)


def expand_by_privilege(register: Register) -> DataFrame:
    """Return one row per waiting spell and claimed privilege, with the municipality added."""
    privilege_spells = register.waiting.join(
        deduplicate_privileges(register.privileges), "application_id"
    )
    return register.with_municipality(privilege_spells)


@count_children_by("mo_id", "privilege_id", "age")
def by_municipality_and_privilege(register: Register) -> DataFrame:
    """Count waiting children by municipality, privilege and age. Daily totals can count a child more than once."""
    return register.with_age(expand_by_privilege(register))


def _add_preferred_start(spells: DataFrame) -> DataFrame:
    return spells.withColumns(
        {"pref_year": year("pref_date"), "pref_month": month("pref_date")}
    )


def _add_age_at_filing(register: Register, spells: DataFrame) -> DataFrame:
    filing_date = col("created_at").cast("date")
    age = age_in_years(col("birthdate"), filing_date)
    return register.with_birthdate(spells).withColumns(
        {"create_date": filing_date, "age_at_filing": age}
    )
