"""Restate the stored attendance table after late-arriving corrections to placements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, date_add, expr, lit, trunc

from cubbyhouse.jobs.placements import (
    PLACEMENTS,
    children_changed_since,
    merge_placements,
)
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import coalesce_zero, union_by_name
from cubbyhouse.operators.totals import aggregate_intervals
from cubbyhouse.plans.placements import build_placement_timelines
from cubbyhouse.plans.register import Register
from cubbyhouse.report.facts import ATTENDANCE_BY_AGE
from cubbyhouse.sources.warehouse import Warehouse

COUNT_COLUMN = "child_visitng_a"


def restate_attendance(
    updates: DataFrame, register: Register, warehouse: Warehouse
) -> DataFrame:
    """Merge placement updates and rewrite only the affected months of attendance.

    The attendance table records the placements version it reflects, committed atomically with its
    rows. A run interrupted after the merge is therefore completed by the next one, and replaying
    the same rows is idempotent. If the table or its recorded version is missing, the table is
    fully rebuilt. ``register`` supplies the groups and children.

    Returns the rows whose count changed, with ``old_cnt`` and ``new_cnt``.
    """
    placements = warehouse.table(PLACEMENTS)
    attendance = warehouse.dated(ATTENDANCE_BY_AGE.name)
    merge_placements(updates, warehouse)
    current_register = register.using(placements=placements.read())
    version = placements.commit().version

    previous_commit = attendance.commit()
    processed_version = previous_commit.marks.get("placements_version")
    if processed_version is None:
        rebuilt = ATTENDANCE_BY_AGE.publish(
            current_register, warehouse, placements_version=version
        )
        return _diff_daily_counts(attendance.read_parts(previous_commit.parts), rebuilt)

    stored_range = attendance.complete_days()
    months = _find_affected_months(
        *children_changed_since(placements, processed_version), stored_range
    )
    before = attendance.read_months(months)
    if months:
        restate_range = DateRange(
            max(min(months), stored_range.first), stored_range.last
        )
        restated = ATTENDANCE_BY_AGE.rows_to_store(
            current_register.on(restate_range), months
        )
        attendance.replace_months(restated, months, placements_version=version)
    else:
        attendance.mark(placements_version=version)
    return _diff_daily_counts(before, attendance.read_months(months))


def _find_affected_months(
    before: DataFrame, after: DataFrame, date_range: DateRange
) -> set[date]:
    """Return the months in which any child's daily group membership differs between the two snapshots."""
    signed_timelines = [
        build_placement_timelines(df).withColumn("change", lit(sign))
        for df, sign in ((before, -1), (after, 1))
    ]
    changes = aggregate_intervals(
        union_by_name(signed_timelines),
        ["child_id", "group_id"],
        date_range,
        ["change"],
    ).filter("change != 0")
    return {
        row.month
        for row in date_range.cut_by_month(changes).select("month").distinct().collect()
    }


def _diff_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the dates and keys whose count differs between two tables with one row per date and key.

    Before the shuffle, the days of a month that share a key and count are packed into a bitmask.
    Only the days set in exactly one table's bitmask are expanded back into rows.
    """
    keys = before.drop("date", COUNT_COLUMN).columns
    sides = {"old": before, "new": after}
    day_bit = expr("shiftleft(1, dayofmonth(date) - 1)")
    combined = union_by_name(df.withColumn(side, day_bit) for side, df in sides.items())
    bitmasks = combined.groupBy(
        trunc("date", "month").alias("month"), *keys, COUNT_COLUMN
    ).agg(*[coalesce_zero(bit_or(side)).alias(side) for side in sides])
    exploded = bitmasks.filter("old != new").selectExpr(
        "*", "explode(sequence(0, 30)) AS day"
    )
    changed = exploded.filter("getbit(old ^ new, day) = 1").groupBy(
        date_add("month", "day").alias("date"), *keys
    )
    return changed.agg(
        *[
            expr(f"sum({COUNT_COLUMN} * getbit({side}, day)) AS {side}_cnt")
            for side in sides
        ]
    )
