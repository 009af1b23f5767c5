"""Kindergarten transfer requests over time. Each child is counted under the kindergarten they attend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cubbyhouse.plans.applications import distinct_wishes
from cubbyhouse.plans.ledgers import count_children_by
from cubbyhouse.plans.register import Register


@count_children_by("unit_id")
def by_unit(register: Register) -> DataFrame:
    """Count children requesting a transfer, by current kindergarten."""
    return register.unit_changes


@count_children_by("unit_id", "age")
def by_age(register: Register) -> DataFrame:
    """Count children requesting a transfer, by current kindergarten and age."""
    return register.with_age(register.unit_changes)


def expand_by_wish(register: Register) -> DataFrame:
    """Return one row per transfer spell and kindergarten requested at any priority, excluding the current one."""
    wishes_df = distinct_wishes(register.wishes).select(
        "application_id", col("unit_id").alias("wished_unit_id")
    )
    spells_df = register.unit_changes.drop("wished_unit_id").join(
        wishes_df, "application_id"
    )
    return spells_df.filter("unit_id != wished_unit_id")
