"""Transformations for applications and their statuses, wishes and privileges. Duplicate feed rows do not affect results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    least,
    lit,
    struct,
)

from cubbyhouse.functions.ages import age_in_months, months_to_years
from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import START, DateRange
from cubbyhouse.operators.ordering import assign_range_slices, with_row_number
from cubbyhouse.operators.relational import coalesce_zero, top_n_per_key
from cubbyhouse.operators.timelines import build_state_timeline, build_scd2_timeline
from cubbyhouse.sources.feeds import read_feed

# Statuses in which an application is still waiting for a place.
OPEN_STATUSES = ("registered", "queued", "referred")
# Sort keys for an application's status rows and for applications, respectively.
STATUS_ORDER = ("status_date", "seq")
FILING_ORDER = ("created_at", "application_id")


def is_open(status: Column) -> Column:
    """Return whether a status is open. Null statuses evaluate to false."""
    return status.isNotNull() & status.isin(*OPEN_STATUSES)


def queue_rank() -> Column:
    """Return the ascending sort key for any queue: privileged applications first, then filing order."""
    return struct((1 - col("priv_status")).alias("ordinary"), *FILING_ORDER)


def wish_order() -> Column:
    """Return the ascending sort key for the wishes within an application."""
    return struct(*_preference_order())


def clean_application_headers(applications: DataFrame) -> DataFrame:
    """Drop the free-text columns from application headers and add the filing date as ``create_date``."""
    filing_date = col("created_at").cast("date").alias("create_date")
    return applications.select(
        "application_id",
        "child_id",
        "created_at",
        filing_date,
        "pref_date",
        "source_id",
    )


def add_child_details(headers: DataFrame, children: DataFrame) -> DataFrame:
    """Add the child's birthdate, sex and age on the filing date."""
    joined = headers.join(
        children.select("child_id", "birthdate", "sex"), "child_id", "left"
    )
    age_months = age_in_months(col("birthdate"), col("create_date"))
    enriched = joined.select(
        *headers.columns, "birthdate", "sex", age_months.alias("age_months")
    )
    return enriched.withColumn("age_years", months_to_years(col("age_months")))


def deduplicate_statuses(statuses: DataFrame) -> DataFrame:
    """Return one row per status change, without the audit columns."""
    return statuses.select(
        "application_id", "seq", "status_date", "status", "unit_id"
    ).distinct()


def get_referrals(statuses: DataFrame) -> DataFrame:
    """Return one row per referral (offer of a place), with its date and the kindergarten offered."""
    referrals = deduplicate_statuses(statuses.filter(col("status") == "referred"))
    return referrals.select(
        "application_id", "seq", col("status_date").alias("referral_date"), "unit_id"
    )


def build_open_periods(
    statuses: DataFrame, days: DateRange, by_status: bool = False
) -> DataFrame:
    """Return the contiguous periods within ``days`` in which each application is open, optionally split by ``status``.

    Status changes that snap to the same date in ``days`` are reduced to the latest one before the
    shuffle, so all history before the first date costs one row per application.
    """
    status_index = coalesce_zero(
        array_position(lit(list(OPEN_STATUSES)), col("status"))
    ).cast("int")
    change_log = statuses.filter(col("status_date") <= date_literal(days.last)).select(
        "application_id",
        days.snap(col("status_date")).alias(START),
        # Pack the sort key into a single bigint so that Spark can aggregate it without sorting.
        expr("shiftleft(bigint(unix_date(status_date)), 32) + seq").alias("step"),
        (status_index if by_status else least(status_index, lit(1))).alias("state"),
    )
    periods = days.clip(
        build_state_timeline(change_log, ["application_id"], "step", "state").filter(
            "state > 0"
        )
    )
    if by_status:
        periods = periods.withColumn(
            "status", get(lit(list(OPEN_STATUSES)), col("state") - 1)
        )
    return periods.drop("state")


def distinct_wishes(wishes: DataFrame) -> DataFrame:
    """Deduplicate wishes by application and kindergarten, keeping the lowest priority value."""
    valid_wishes = wishes.filter("unit_id IS NOT NULL")
    return valid_wishes.groupBy("application_id", "unit_id").agg(
        F.min("priority").alias("priority")
    )


def rank_wishes(wishes: DataFrame) -> DataFrame:
    """Rank each application's distinct kindergartens by preference in ``wish_rank``.

    Very long wish lists are split into range slices and ranked by multiple tasks.
    """
    with_sort_key = distinct_wishes(wishes).withColumn("preference", wish_order())
    sliced = assign_range_slices(with_sort_key, ["application_id", "preference"])
    ranked = with_row_number(sliced, ["application_id"], ["preference"], "wish_rank")
    return ranked.select("application_id", "unit_id", col("wish_rank").cast("int"))


def get_first_choices(wishes: DataFrame) -> DataFrame:
    """Return the first-choice kindergarten of each application that lists at least one."""
    valid_wishes = wishes.filter("unit_id IS NOT NULL")
    return valid_wishes.groupBy("application_id").agg(
        F.min(wish_order())["unit_id"].alias("unit_id")
    )


def deduplicate_privileges(privileges: DataFrame) -> DataFrame:
    """Return one row per application and privilege, regardless of supporting documents."""
    return privileges.select("application_id", "privilege_id").distinct()


def status_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return the validity interval of each application status, keeping only the last change per day."""
    statuses = read_feed(spark, source, "application_statuses")
    change_log = statuses.select(
        "application_id", "seq", "status", col("status_date").alias(START)
    )
    return build_scd2_timeline(change_log, ["application_id"], "seq").withColumn(
        "is_open", is_open(col("status"))
    )


def first_choice(spark: SparkSession, source: str) -> DataFrame:
    """Return the kindergarten each application is counted under and the number of kindergartens tied at that priority."""
    priority_levels = (
        distinct_wishes(read_feed(spark, source, "application_wishes"))
        .groupBy("application_id", "priority")
        .agg(F.min("unit_id").alias("unit_id"), count("*").alias("tied_units"))
    )
    top_choices = top_n_per_key(
        priority_levels, ["application_id"], _preference_order(), 1, "level"
    )
    joined = read_feed(spark, source, "applications").join(
        top_choices, "application_id", "left"
    )
    return joined.select(
        "application_id",
        "unit_id",
        "priority",
        coalesce_zero("tied_units").alias("tied_units"),
    )


def _preference_order() -> list[Column]:
    """Return the sort columns for wishes: ascending priority with nulls last, then ascending kindergarten ID."""
    return [col("priority").isNull(), col("priority"), col("unit_id")]
