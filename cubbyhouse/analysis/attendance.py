"""Attendance and capacity analyses: child histories, corrections, overcrowding and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from cubbyhouse.operators.days import END, START, inclusive_date_columns
from cubbyhouse.operators.relational import top_n_per_key
from cubbyhouse.operators.timelines import (
    timeline_window,
    merge_adjacent_intervals,
    add_run_start,
)
from cubbyhouse.operators.totals import (
    pivot_interval_counts,
    drill_across,
    compute_monthly_balance,
)
from cubbyhouse.plans import attendance, queue
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates


def child_timeline(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return each child's history as date intervals with constant state, kindergarten and transfer request flags."""
    register = (
        Register(spark, source, dates)
        .sharing("placed", "open_applications")
        .sharing("attending")
    )
    spells_by_flag = {
        "attends": register.attending,
        "waits": register.waiting,
        "wants_unit": register.unit_changes,
        "wants_group": register.group_changes,
    }
    keys = ["child_id", "unit_id"]
    indicators = [
        spells.select(*keys, START, END, lit(1).alias(name))
        for name, spells in spells_by_flag.items()
    ]
    return drill_across(indicators, keys, register.days).select(
        "child_id",
        *inclusive_date_columns(),
        expr("IF(attends > 0, 'attending', 'waiting')").alias("state"),
        "unit_id",
        *[(col(flag) > 0).alias(flag) for flag in ("wants_unit", "wants_group")],
    )


def attendance_flow_balance(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Break down each kindergarten's monthly attendance change into admissions, transfers in and out, and departures.

    Only month-start snapshots are compared. A child placed in different kindergartens in consecutive
    snapshots counts as a transfer; a group change does not. An unknown kindergarten is treated as a
    separate one. ``closing`` equals ``opening`` plus the two inflows minus the two outflows, and each
    month's total transfers in and out are equal.
    """
    days = dates.history.month_starts
    attending = Register(spark, source, dates).on(days).attending
    child_window = timeline_window(["child_id"])
    flow_cols = {
        "entry": when(lag(END).over(child_window) == col(START), "moved_in").otherwise(
            "admitted"
        ),
        "exit": when(lead(START).over(child_window) == col(END), "moved_out").otherwise(
            "departed"
        ),
    }
    spells = merge_adjacent_intervals(
        attending.select("child_id", "unit_id", START, END), ["child_id"]
    ).withColumns(flow_cols)
    return compute_monthly_balance(
        spells, ["unit_id"], days, ["admitted", "moved_in", "moved_out", "departed"]
    )


def overfull_group_spells(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the contiguous periods in which a group was over capacity."""
    over_capacity = attendance.occupancy_by_group(
        Register(spark, source, dates)
    ).filter("free_places < 0")
    excess = -col("free_places")
    duration_days = datediff(END, START)
    return (
        add_run_start(over_capacity, ["group_id"])
        .groupBy("group_id", col("run_start").alias("first_day"))
        .agg(
            date_sub(F.max(END), 1).alias("last_day"),
            min_by("unit_id", START).alias("unitID"),
            F.sum(duration_days).cast("int").alias("day_cnt"),
            F.max(excess).alias("peak_excess"),
            F.sum(excess * duration_days).alias("excess_child_days"),
        )
    )


def place_availability(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the share of children needing a place who have one, per month start, municipality and age band.

    A waiting child needs a place from their preferred start date, or immediately if that date is null.
    """
    days = dates.history.month_starts
    register = Register(spark, source, dates).on(days)
    due_date = least(greatest("pref_date", START), END)
    waiting_phases = array(
        struct(lit("waiting_later").alias("need"), col(START), due_date.alias(END)),
        struct(lit("waiting_now").alias("need"), due_date.alias(START), col(END)),
    )
    demand = register.waiting.select(
        "child_id", "unit_id", inline(waiting_phases)
    ).unionByName(
        register.attending.select(
            "child_id", "unit_id", lit("attending").alias("need"), START, END
        )
    )
    enriched = register.with_municipality(
        register.with_age_band(demand)
    ).withColumnRenamed("mo_id", "moID")
    pivot_values = ("attending", "waiting_now", "waiting_later")
    totals = days.expand(
        pivot_interval_counts(
            enriched, ["moID", "age_band"], days, "need", pivot_values
        )
    )
    return totals.withColumn(
        "availability", expr("try_divide(attending, attending + waiting_now)")
    )


def most_pressed_units(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES, count: int = 5
) -> DataFrame:
    """Return the top ``count`` kindergartens by waiting applicants per place, per recent month start and municipality."""
    days = dates.recent.month_starts
    register = Register(spark, source, dates).on(days)
    demand = queue.expand_by_wish(register).select(
        "unit_id", START, END, lit(1).alias("wishing")
    )
    supply = register.groups.select(
        "unit_id", START, END, col("max_count").alias("places")
    )
    unit_totals = drill_across([demand, supply], ["unit_id"], days).filter(
        "wishing > 0 AND places > 0"
    )
    snapshots = days.expand(
        register.with_municipality(unit_totals).filter("mo_id IS NOT NULL")
    )
    demand_ratios = snapshots.withColumn("pressure", col("wishing") / col("places"))
    order_by = [desc("pressure"), desc("wishing"), "unit_id"]
    return top_n_per_key(
        demand_ratios, ["date", "mo_id"], order_by, count, "pressure_rank"
    ).selectExpr(
        "date",
        "mo_id AS moID",
        "pressure_rank",
        "unit_id AS unitID",
        "wishing",
        "places",
        "pressure",
    )
