"""Waiting-list analyses: queue positions, flows, trends, wait times and place allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    when,
)

from cubbyhouse.functions.periods import SCHOOL_FIRST_MONTH, date_literal, year_start
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.matching import allocate
from cubbyhouse.operators.ordering import assign_range_slices, with_row_number
from cubbyhouse.operators.quantiles import histogram_summary
from cubbyhouse.operators.relational import join_null_safe, union_by_name
from cubbyhouse.operators.timelines import timeline_window, merge_adjacent_intervals
from cubbyhouse.operators.totals import (
    densify_counts,
    compute_monthly_balance,
    aggregate_intervals,
)
from cubbyhouse.plans import attendance, queue
from cubbyhouse.plans.applications import queue_rank, rank_wishes
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.warehouse import Warehouse

WAITING_SKETCHES = "waiting_sketches"
# 2^14 buckets keep a sketch within 16 kB and its standard error under 1 percent.
SKETCH_LG_CONFIG_K = 14


def queue_positions(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return each waiting child's queue position per requested kindergarten and recent month start.

    A kindergarten has one queue per age band, sorted by privileged applications first, then by filing order.
    """
    days = dates.recent.month_starts
    register = Register(spark, source, dates).on(days)
    enriched = register.with_privilege(register.with_age_band(register.waiting))
    queue_entries = queue.expand_by_wish(
        register.using(waiting=days.clip(enriched))
    ).select("unit_id", "child_id", "age_band", queue_rank().alias("rank"), START, END)
    snapshots = days.expand(
        assign_range_slices(queue_entries, ["unit_id", "age_band", "rank"])
    )
    numbered = with_row_number(
        snapshots,
        ["date", "unit_id", "age_band"],
        ["rank"],
        "queue_position",
        "queue_length",
    )
    return numbered.select(
        "date", "unit_id", "child_id", "age_band", "queue_position", "queue_length"
    )


def queue_flow_balance(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Break down each kindergarten's monthly queue change into joined, placed, switched and dropped counts.

    Only month-start snapshots are compared. ``closing`` equals ``opening`` plus ``joined`` minus the three outflows.
    """
    days = dates.history.month_starts
    register = Register(spark, source, dates).on(days)
    states = union_by_name(
        [
            register.waiting.select(
                "child_id", "unit_id", START, END, lit(True).alias("waits")
            ),
            register.placed.select("child_id", START, END, lit(False).alias("waits")),
        ]
    )
    child_window = timeline_window(["child_id"])
    is_waiting_next = when(
        lead(START).over(child_window) == col(END), lead("waits").over(child_window)
    )
    exit_reason = (
        when(col("waits_next"), "switched")
        .when(~col("waits_next"), "placed")
        .otherwise("dropped")
    )
    spells = (
        merge_adjacent_intervals(states, ["child_id"])
        .withColumn("waits_next", is_waiting_next)
        .filter("waits")
    )
    spells = spells.withColumns({"entry": lit("joined"), "exit": exit_reason})
    return compute_monthly_balance(
        spells, ["unit_id"], days, ["joined", "placed", "switched", "dropped"]
    )


def queue_trend(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compare each municipality's daily queue length with the prior year, the pinned day and a 28-day moving average."""
    register = Register(spark, source, dates)
    enriched = register.with_municipality(register.waiting)
    counts = densify_counts(
        enriched, register.feed("municipalities"), "mo_id", register.days, "waiting"
    )
    date_window = Window.partitionBy("mo_id").orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans_leap_day = datediff("date", add_months("date", -12)) == 366
    year_ago_count = when(
        spans_leap_day, lag("waiting", 366).over(date_window)
    ).otherwise(lag("waiting", 365).over(date_window))
    baseline_count = F.max(
        when(col("date") == date_literal(dates.pinned_day), col("waiting"))
    ).over(unbounded_window)
    return register.days.expand(counts).select(
        "date",
        col("mo_id").alias("moID"),
        "waiting",
        year_ago_count.alias("waiting_year_ago"),
        (col("waiting") - baseline_count).alias("change_vs_pinned"),
        avg("waiting")
        .over(date_window.rowsBetween(-27, Window.currentRow))
        .alias("mean_28d"),
    )


def approx_waiting_children(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Estimate the distinct count of waiting children per municipality, by month and by school year.

    Distinct counts are not additive across months, so a HyperLogLog sketch is stored per month and
    municipality. Longer periods are estimated by merging the stored sketches.
    """
    register = Register(spark, source, dates)
    sketches = (
        register.days.cut_by_month(register.with_municipality(register.waiting))
        .groupBy("month", col("mo_id").alias("moID"))
        .agg(hll_sketch_agg("child_id", SKETCH_LG_CONFIG_K).alias("children"))
    )
    stored_sketches = Warehouse(spark, warehouse).store(WAITING_SKETCHES, sketches)
    return (
        stored_sketches.withColumn(
            "school_year", year_start(col("month"), SCHOOL_FIRST_MONTH)
        )
        .unpivot(
            ["moID", "children"],
            ["month", "school_year"],
            "period_type",
            "period_start",
        )
        .groupBy("period_type", "period_start", "moID")
        .agg(hll_sketch_estimate(hll_union_agg("children")).alias("child_estimate"))
    )


def approx_wait_quantiles(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of days waited so far, per recent day and municipality.

    Children who applied on the same day have the same wait time. Pre-aggregating them into cohorts
    leaves at most one row per municipality, day and filing date regardless of the number of children,
    which is small enough to compute exact percentiles.
    """
    register = Register(spark, source, dates).on(dates.recent)
    enriched = register.with_municipality(register.waiting).withColumn(
        "filed", col("created_at").cast("date")
    )
    cohorts = aggregate_intervals(
        enriched, ["mo_id", "filed"], register.days, count="waiting"
    )
    # Repartition by month and municipality before exploding to days to avoid shuffling the daily rows.
    monthly_cohorts = register.days.cut_by_month(cohorts).repartition("month", "mo_id")
    wait_times = register.days.expand(monthly_cohorts).withColumn(
        "days", datediff("date", "filed")
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    summary = histogram_summary(
        wait_times, ["date", "mo_id", "month"], "days", "waiting", percentiles
    )
    return summary.selectExpr("date", "mo_id AS moID", "waiting", *percentiles)


def place_allocation(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Propose referrals by allocating the places free on the load date to waiting children in queue order.

    Each child in turn is assigned their most preferred kindergarten with remaining capacity.
    ``choice_no`` is its preference rank. ``unit_id`` and ``choice_no`` are null for unassigned children.
    """
    register = Register(spark, source, dates).on(dates.today).sharing("waiting")
    free_capacity = attendance.occupancy(register, ["unit_id"]).select(
        "unit_id", "free_places"
    )
    children = register.waiting.select("child_id", "application_id", "created_at")
    ranked_applications = register.with_privilege(children).select(
        "application_id", queue_rank().alias("rank")
    )
    preferences = rank_wishes(
        register.wishes.join(children, "application_id", "left_semi")
    )
    candidates = join_null_safe(
        ranked_applications.join(preferences, "application_id"),
        free_capacity,
        ["unit_id"],
    )
    allocations = allocate(
        candidates, "application_id", "unit_id", "wish_rank", "rank", "free_places"
    )
    return children.join(allocations, "application_id", "left").selectExpr(
        "child_id", "application_id", "unit_id", "wish_rank AS choice_no"
    )
