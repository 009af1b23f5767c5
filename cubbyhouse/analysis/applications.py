"""Application-level analyses, regardless of whether the child is on the waiting list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lag,
    max_by,
    struct,
    trunc,
)

from cubbyhouse.functions.ages import age_in_months
from cubbyhouse.functions.periods import date_literal, school_year
from cubbyhouse.functions.wildcards import first_match
from cubbyhouse.operators.days import START
from cubbyhouse.operators.ordering import number_by_first_appearance
from cubbyhouse.operators.relational import join_null_safe
from cubbyhouse.operators.timelines import timeline_window
from cubbyhouse.operators.totals import densify_counts
from cubbyhouse.plans.applications import FILING_ORDER, STATUS_ORDER, is_open
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.feeds import read_feed

# Match notes that start with "I ask", mention relocation, contain "100%" or end with an abbreviated group name.
NOTE_PATTERNS = ("прошу*", "*переезд*", "*100%*", "*гр_?")


def open_applications_daily(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count open applications per day and first choice, including zero counts and the day-over-day change."""
    register = Register(spark, source, dates)
    units = register.feed("kindergartens")
    counts = densify_counts(
        register.open_applications, units, "unit_id", register.days, "open_cnt"
    )
    deltas = counts.withColumns(
        {
            "since": col(START),
            "step": col("open_cnt")
            - lag("open_cnt").over(timeline_window(["unit_id"])),
        }
    )
    return register.days.expand(deltas).selectExpr(
        "date", "unit_id", "open_cnt", "IF(date = since, step, 0) AS net_change"
    )


def application_funnel(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count applications at each funnel stage (queued, then referred, then enrolled) per filing month and channel."""
    register = Register(spark, source, dates)
    status_log = register.statuses.filter(
        col("status_date") <= date_literal(dates.load_date)
    )
    status_events = status_log.select(
        "application_id", "status", struct(*STATUS_ORDER).alias("step")
    )
    milestones = status_events.groupBy("application_id").agg(
        F.expr("min(step) FILTER (WHERE status = 'queued')").alias("first_queued"),
        F.expr("max(step) FILTER (WHERE status = 'enrolled')").alias("last_enrolled"),
    )
    is_referred_after_queued = F.expr("status = 'referred' AND step > first_queued")
    stage_exprs = {
        "queued": bool_or(col("status") == "queued"),
        "referred": bool_or(is_referred_after_queued),
        "enrolled": bool_or(
            is_referred_after_queued & (col("step") < col("last_enrolled"))
        ),
        "still_open": max_by(is_open(col("status")), "step"),
    }
    stage_flags = (
        join_null_safe(status_events, milestones, ["application_id"])
        .groupBy("application_id")
        .agg(*[expr.alias(stage) for stage, expr in stage_exprs.items()])
    )
    return (
        register.applications.join(stage_flags, "application_id", "left")
        .groupBy(trunc("create_date", "month").alias("filing_month"), "source_id")
        .agg(
            count("*").alias("filed"),
            *[count_if(stage).alias(stage) for stage in stage_exprs],
        )
    )


def applicant_cube(spark: SparkSession, source: str) -> DataFrame:
    """Count applications and distinct children in a cube over school year, municipality and age band.

    ``rolled_up`` is the grouping ID: a bitmask of the aggregated dimensions, with values 4, 2 and 1 respectively.
    """
    register = Register(spark, source)
    filing_date = col("create_date")
    enriched = register.with_birthdate(
        register.with_municipality(register.with_first_choice(register.applications))
    )
    attributes = enriched.select(
        "child_id",
        school_year(filing_date).alias("school_year"),
        col("mo_id").alias("moID"),
        register.age_bands.of(age_in_months(col("birthdate"), filing_date)).alias(
            "age_band"
        ),
    )
    cube = attributes.cube("school_year", "moID", "age_band").agg(
        grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("application_cnt"),
        count_distinct("child_id").alias("child_cnt"),
    )
    return cube.select(
        "rolled_up", "school_year", "moID", "age_band", "application_cnt", "child_cnt"
    )


def first_seen_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return each application with a sequential child number, assigned from 1 in order of first application."""
    applications = read_feed(spark, source, "applications")
    numbered = number_by_first_appearance(
        applications, "child_id", FILING_ORDER, "child_no"
    )
    return numbered.select("application_id", "child_id", "child_no")


def wildcard_note_search(
    spark: SparkSession, source: str, patterns: Sequence[str] = NOTE_PATTERNS
) -> DataFrame:
    """Return the 1-based index of the first pattern that fully matches each application's note, or 0 if none does."""
    pattern_no = first_match(col("note"), patterns).alias("pattern_no")
    return read_feed(spark, source, "applications").select("application_id", pattern_no)
