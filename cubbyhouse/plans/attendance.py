"""Attendance and capacity over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from cubbyhouse.operators.ageing import split_by_age
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.relational import (
    ROWS_PER_GATHERING,
    with_membership_flag,
    repartition_unless_skewed,
    join_null_safe,
    union_by_name,
)
from cubbyhouse.operators.totals import aggregate_intervals
from cubbyhouse.plans.ledgers import IntervalAggregate, count_children_by
from cubbyhouse.plans.register import Register
from cubbyhouse.sources.scratch import materialize

GROUP_KEYS = ("group_id", "unit_id", "age_cat_id", "work_type_id")
MODE_KEYS = ("unit_id", "work_type_id")
OCCUPANCY_MEASURES = ("attending", "places", "free_places")


def place_ledger(register: Register) -> DataFrame:
    """Return occupancy entries that are additive at any grain: an active group adds places and a child uses one.

    A group with unknown capacity contributes its children but no places or free places. A group over
    capacity contributes negative free places, so totals reconcile. Children with no active group are excluded.
    """
    capacity = col("max_count")
    capacity_entries = register.groups.select(
        *GROUP_KEYS,
        START,
        END,
        lit(0).alias("attending"),
        capacity.alias("places"),
        capacity.alias("free_places"),
    )
    attendance_entries = register.attending.filter("unit_id IS NOT NULL").select(
        *GROUP_KEYS,
        START,
        END,
        lit(1).alias("attending"),
        when(capacity.isNotNull(), -1).alias("free_places"),
    )
    return union_by_name([capacity_entries, attendance_entries])


def occupancy(register: Register, keys: Sequence[str]) -> DataFrame:
    """Aggregate children, places and free places by ``keys``, including keys with no attendance."""
    return aggregate_intervals(
        place_ledger(register), keys, register.days, OCCUPANCY_MEASURES
    )


def offered_places(register: Register) -> DataFrame:
    """Return the capacity of every active group as ``places``."""
    return register.groups.withColumnRenamed("max_count", "places")


occupancy_by_group = IntervalAggregate(place_ledger, GROUP_KEYS, OCCUPANCY_MEASURES)
occupancy_by_mode = IntervalAggregate(place_ledger, MODE_KEYS, OCCUPANCY_MEASURES)
capacity_by_mode = IntervalAggregate(offered_places, MODE_KEYS, ("places",))


@count_children_by("unit_id", "age_cat_id", "age")
def by_age(register: Register) -> DataFrame:
    """Count attending children by kindergarten, group age category and child age."""
    return register.with_age(register.attending)


def by_age_gathered(register: Register) -> DataFrame:
    """Compute ``by_age`` with one shuffle of the spells, before they fan out into age segments and boundary deltas.

    The spells are materialized eagerly. Skewed keys with too many spells for one task, such as the
    null kindergarten, are pre-aggregated before the shuffle, as in ``by_age``.
    """
    keys = [key for key in by_age.keys if key != "age"]
    with_birthdate = register.days.clip(register.attending_with_birthdate())
    spells = materialize(with_birthdate.select(*keys, "birthdate", START, END))
    skewed_keys = materialize(
        spells.groupBy(*keys).count().filter(col("count") > ROWS_PER_GATHERING)
    )
    # Each skewed key accounts for at least a full task of spells, so there are few enough to broadcast.
    non_skewed_spells, skewed_spells = (
        join_null_safe(spells, broadcast(skewed_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    dfs = [
        repartition_unless_skewed(non_skewed_spells, keys, ROWS_PER_GATHERING),
        skewed_spells,
    ]
    return union_by_name(
        aggregate_intervals(
            split_by_age(df), by_age.keys, register.days, count=by_age.count
        )
        for df in dfs
    )


@count_children_by("unit_id", "priv_status")
def by_privilege(register: Register) -> DataFrame:
    """Count attending children by kindergarten and whether any of their applications claims a privilege."""
    privileged = register.with_privilege(register.applications).filter(
        "priv_status = 1"
    )
    return with_membership_flag(
        register.attending, privileged, "child_id", "priv_status"
    )
