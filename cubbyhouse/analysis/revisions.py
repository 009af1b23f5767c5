"""Compare point-in-time counts with their revised values after late-arriving data and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, least, lit

from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.temporal_joins import overlap_join
from cubbyhouse.operators.timelines import resolve_overlaps_by_rank, fill_gaps
from cubbyhouse.operators.totals import drill_across
from cubbyhouse.plans.applications import STATUS_ORDER, is_open, wish_order
from cubbyhouse.plans.lists import attending_spells, waiting_spells
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates


def attendance_as_reported(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compare point-in-time and revised attendance per month start and kindergarten."""
    days = dates.history.month_starts
    register = Register(spark, source, dates).on(days)
    return _compute_revisions(
        attending_spells(_point_in_time_placements(register), register.groups, days),
        register.attending,
        days,
    )


def queue_as_reported(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compare point-in-time and revised queue lengths per month start and first choice."""
    days = dates.history.month_starts
    register = Register(spark, source, dates).on(days)
    reported_spells = waiting_spells(
        _point_in_time_open_applications(register),
        _point_in_time_placements(register),
        days,
    )
    return _compute_revisions(reported_spells, register.waiting, days)


def _compute_revisions(
    reported_spells: DataFrame, final_spells: DataFrame, days: DateRange
) -> DataFrame:
    spells_by_metric = {"reported_cnt": reported_spells, "final_cnt": final_spells}
    indicators = [
        spells.select("unit_id", START, END, lit(1).alias(name))
        for name, spells in spells_by_metric.items()
    ]
    counts = days.expand(drill_across(indicators, ["unit_id"], days))
    return counts.withColumn("revision", col("final_cnt") - col("reported_cnt"))


def _point_in_time_open_applications(register: Register) -> DataFrame:
    """Return each application's open periods and first choice, using only the rows recorded by each date.

    A status or preference becomes a candidate on the date it is known, and the top-ranked candidate
    is selected for each date.
    """
    days = register.days
    keys = ["application_id"]
    recorded_date = col("recorded_at").cast("date")

    def to_open_ended_intervals(
        df: DataFrame, valid_from: Column, *columns: str | Column
    ) -> DataFrame:
        return days.clip(
            df.select(
                *keys,
                *columns,
                valid_from.alias(START),
                lit(None).cast("date").alias(END),
            )
        )

    status_intervals = to_open_ended_intervals(
        register.statuses,
        greatest("status_date", recorded_date),
        *STATUS_ORDER,
        "status",
    )
    open_periods = resolve_overlaps_by_rank(
        status_intervals, keys, STATUS_ORDER, greatest=True
    ).filter(is_open(col("status")))
    open_applications = open_periods.join(register.applications, keys).withColumn(
        START, greatest(START, "create_date")
    )

    valid_preferences = register.wishes.filter("unit_id IS NOT NULL")
    preference_intervals = to_open_ended_intervals(
        valid_preferences, recorded_date, wish_order().alias("preference"), "unit_id"
    )
    first_choices = fill_gaps(
        resolve_overlaps_by_rank(preference_intervals, keys, ["preference"]).drop(
            "preference"
        ),
        keys,
        days,
    )
    return overlap_join(
        days.clip(
            open_applications.select(*keys, "child_id", "created_at", START, END)
        ),
        first_choices,
        keys,
        days,
        "left",
    )


def _point_in_time_placements(register: Register) -> DataFrame:
    """Return each child's placement intervals, using only the extracts delivered by each date.

    To avoid replaying the history for every day, each version is assigned the validity interval in which
    it was the latest known. Where a child's intervals overlap, the most recently started placement is selected.
    """
    extract_window = Window.partitionBy("placement_id").orderBy("extracted_on")
    latest_known_versions = (
        register.feed("placements")
        .distinct()
        .withColumn("newest", F.max("updated_at").over(extract_window))
        .filter("updated_at = newest")
        .withColumn(END, lead("extracted_on").over(extract_window))
    )
    version_intervals = latest_known_versions.filter(
        "start_date IS NOT NULL"
    ).withColumn(START, greatest("extracted_on", "start_date"))
    candidates = register.days.clip(
        version_intervals.drop("updated_at", "extracted_on", "newest")
    )
    latest_placements = resolve_overlaps_by_rank(
        candidates, ["child_id"], ["start_date", "placement_id"], greatest=True
    )
    return register.days.clip(latest_placements.withColumn(END, least(END, "end_date")))
