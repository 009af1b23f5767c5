"""Data quality checks on the register: stale applications, late entries and cross-feed mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, trunc, when

from cubbyhouse.functions.ages import age_in_years
from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import START
from cubbyhouse.operators.quantiles import histogram_summary
from cubbyhouse.operators.relational import get_latest_per_key, union_by_name
from cubbyhouse.operators.temporal_joins import as_of_join
from cubbyhouse.plans.applications import STATUS_ORDER, deduplicate_statuses, is_open
from cubbyhouse.plans.placements import build_placement_timelines
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.feeds import read_feed

MAX_AGE_YEARS = 8
RESPONSE_DEADLINE_DAYS = 60


def stale_applications(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return applications that are open on the load date but should probably be closed.

    These inflate the queue and occupy positions in it. ``reason`` is the first that applies of
    ``has_first_choice`` (the child already attends it), ``too_old`` and ``unanswered_referral``.
    ``status_since`` is the date of the latest status row, so a second referral resets the response deadline.
    """
    register = Register(spark, source, dates).on(dates.today)
    load_date = date_literal(dates.load_date)
    statuses_to_date = register.statuses.filter(col("status_date") <= load_date).select(
        "application_id", *STATUS_ORDER, "status"
    )
    attended_units = register.attending.selectExpr(
        "child_id", "unit_id AS attended_unit_id"
    )
    is_unanswered = (col("status") == "referred") & (
        datediff(load_date, "status_since") > RESPONSE_DEADLINE_DAYS
    )
    reason = (
        when(col("unit_id") == col("attended_unit_id"), "has_first_choice")
        .when(age_in_years(col("birthdate"), load_date) >= MAX_AGE_YEARS, "too_old")
        .when(is_unanswered, "unanswered_referral")
    )
    return (
        get_latest_per_key(statuses_to_date, ["application_id"], STATUS_ORDER)
        .filter(is_open(col("status")))
        .withColumnRenamed("status_date", "status_since")
        .join(register.applications, "application_id")
        .transform(register.with_first_choice)
        .transform(register.with_birthdate)
        .join(attended_units, "child_id", "left")
        .select(
            "application_id",
            "child_id",
            "unit_id",
            "status",
            "status_since",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def status_entry_lag(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the lag in days between a status taking effect and being recorded, per entry month.

    This shows how far back a nightly extract can change the queue, and therefore how long to wait
    before treating a day's figures as final.
    """
    status_log = read_feed(spark, source, "application_statuses")
    entry_date = col("recorded_at").cast("date")
    histogram = (
        status_log.select(
            "application_id", "seq", "status_date", entry_date.alias("entered")
        )
        .distinct()
        .groupBy(
            trunc("entered", "month").alias("entry_month"),
            datediff("entered", "status_date").alias("lag"),
        )
        .agg(count("*").alias("status_cnt"))
    )
    percentiles = {"median_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    summary = histogram_summary(
        histogram, ["entry_month"], "lag", "status_cnt", percentiles
    )
    return summary.withColumnRenamed("mean", "mean_days")


def enrolment_placement_audit(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Reconcile enrolments in the status log with placements, per child and kindergarten.

    ``finding`` is ``matched``, ``no_enrolment``, ``no_placement``, or ``no_unit`` if the kindergarten is
    unknown. ``lag_days`` runs from the first enrolment to the first placement. No date filter is applied.
    """
    register = Register(spark, source, dates)
    enrolments = deduplicate_statuses(
        register.statuses.filter("status = 'enrolled'")
    ).join(register.applications, "application_id")
    placement_starts = build_placement_timelines(register.placements).select(
        "child_id", "group_id", col(START).alias("placed_on")
    )
    placements = as_of_join(
        placement_starts, register.groups, ["group_id"], "placed_on", dates.history
    )
    finding = (
        when(col("unit_id").isNull(), "no_unit")
        .when(col("enrolment_cnt") == 0, "no_enrolment")
        .when(col("placement_cnt") == 0, "no_placement")
        .otherwise("matched")
    )
    return (
        union_by_name([enrolments, placements])
        .groupBy("child_id", "unit_id")
        .agg(
            count("status_date").alias("enrolment_cnt"),
            count("placed_on").alias("placement_cnt"),
            F.min("status_date").alias("enrolled_on"),
            F.min("placed_on").alias("placed_on"),
        )
        .withColumns(
            {"lag_days": datediff("placed_on", "enrolled_on"), "finding": finding}
        )
    )
