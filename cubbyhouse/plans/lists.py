"""The four daily lists, represented as spells: intervals that never overlap for the same child.

All interval arguments must be clipped to the same date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.relational import union_by_name, top_n_per_key
from cubbyhouse.operators.temporal_joins import overlap_join
from cubbyhouse.operators.timelines import resolve_overlaps_by_rank, fill_gaps
from cubbyhouse.plans.applications import FILING_ORDER


def attending_spells(
    placements: DataFrame, groups: DataFrame, days: DateRange
) -> DataFrame:
    """Return spells of placed children, with their group's kindergarten, age category, mode and capacity.

    A child whose group has no active version still counts as attending, with nulls for those attributes.
    """
    group_versions = fill_gaps(groups.drop("version_id"), ["group_id"], days)
    return overlap_join(placements, group_versions, ["group_id"], days, how="left")


def waiting_spells(
    open_applications: DataFrame,
    placements: DataFrame,
    days: DateRange,
    stored: bool = False,
) -> DataFrame:
    """Return spells of children with an open application and no placement, keeping the earliest-filed application.

    Placements are ranked together with applications and take precedence wherever they overlap.
    A single-day range needs no timeline. ``stored`` indicates that both inputs are cheap to scan twice.
    """
    if days.first == days.last:
        unplaced = days.clip(open_applications).join(
            days.clip(placements), "child_id", "left_anti"
        )
        return top_n_per_key(unplaced, ["child_id"], FILING_ORDER, 1, "_filed").drop(
            "_filed"
        )
    candidates = union_by_name(
        [
            open_applications.withColumn("waits", lit(True)),
            placements.select("child_id", START, END, lit(False).alias("waits")),
        ]
    )
    return (
        resolve_overlaps_by_rank(
            candidates, ["child_id"], ["waits", *FILING_ORDER], stored=stored
        )
        .filter("waits")
        .drop("waits")
    )


def unit_change_spells(
    open_applications: DataFrame, attending: DataFrame, days: DateRange
) -> DataFrame:
    """Return spells of attending children with an open application whose first choice is a different kindergarten."""
    first_choices = open_applications.filter("unit_id IS NOT NULL").select(
        "child_id", *FILING_ORDER, col("unit_id").alias("wished_unit_id"), START, END
    )
    attendance = attending.filter("unit_id IS NOT NULL").select(
        "child_id", "unit_id", START, END
    )
    transfer_requests = overlap_join(
        first_choices, attendance, ["child_id"], days
    ).filter("unit_id != wished_unit_id")
    return resolve_overlaps_by_rank(transfer_requests, ["child_id"], FILING_ORDER).drop(
        "created_at"
    )


def group_change_spells(
    requests: DataFrame, attending: DataFrame, groups: DataFrame, days: DateRange
) -> DataFrame:
    """Return spells of children with an open request to move from their group to another in the same kindergarten.

    ``requests`` must not be clipped, because overlapping requests are ranked by their original start date.
    """
    change_requests = requests.filter("from_group_id != to_group_id").withColumn(
        "request_date", col(START)
    )
    change_requests = days.clip(
        change_requests.withColumnRenamed("from_group_id", "group_id")
    )
    attendance = attending.filter("unit_id IS NOT NULL").select(
        "child_id", "group_id", "unit_id", START, END
    )
    target_groups = days.clip(
        groups.select(col("group_id").alias("to_group_id"), "unit_id", START, END)
    )
    current_group_requests = overlap_join(
        change_requests, attendance, ["child_id", "group_id"], days
    )
    same_unit_requests = overlap_join(
        current_group_requests, target_groups, ["to_group_id", "unit_id"], days
    )
    return resolve_overlaps_by_rank(
        same_unit_requests, ["child_id"], ["request_date", "movement_id"]
    ).drop("request_date")
