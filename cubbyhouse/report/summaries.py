"""Summary reports that aggregate fact data by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, try_divide

from cubbyhouse.functions.periods import fiscal_quarter, fiscal_year, school_year
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.relational import join_null_safe, coalesce_zero, union_by_name
from cubbyhouse.operators.totals import aggregate_intervals
from cubbyhouse.plans import attendance, queue
from cubbyhouse.plans.register import Register
from cubbyhouse.report.facts import QUEUE_STATUS_DAILY, QUEUE_STATUS_MONTH_START
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.scratch import materialize


def municipality_attendance(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the main report: attending children and free places per municipality at each recent month start."""
    days = dates.recent.month_starts
    register = Register(spark, source, dates).on(days)
    ledger_df = register.with_municipality(attendance.place_ledger(register))
    totals_df = aggregate_intervals(
        ledger_df, ["mo_id"], days, ["attending", "free_places"]
    )
    return days.expand(_add_municipality_name(register, totals_df)).select(
        "date",
        school_year(col("date")).alias("school_year"),
        "moID",
        "MO_name",
        "attending",
        "free_places",
    )


def legal_entity_occupancy(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return child-days, place-days and their ratio per legal entity and fiscal quarter since the cutoff."""
    register = Register(spark, source, dates).on(dates.recent)
    units_df = register.feed("kindergartens").select("unit_id", "legal_id")
    monthly_df = register.days.cut_by_month(
        attendance.occupancy(register, ["unit_id"]).join(units_df, "unit_id", "left")
    )
    month = col("month")
    num_days = datediff(END, START)
    totals_df = monthly_df.groupBy(
        "legal_id",
        fiscal_year(month).alias("fiscal_year"),
        fiscal_quarter(month).alias("fiscal_quarter"),
    ).agg(
        count_distinct("unit_id").alias("unit_cnt"),
        F.sum(col("attending") * num_days).alias("child_days"),
        F.sum(coalesce_zero("places") * num_days).alias("place_days"),
    )
    return totals_df.withColumn("occupancy", try_divide("child_days", "place_days"))


def age_category_fit(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count attending children at each month start, by group age category and child age category."""
    days = dates.history.month_starts
    register = Register(spark, source, dates).on(days)
    intervals_df = register.with_age_band(register.attending).withColumnsRenamed(
        {"age_cat_id": "group_cat_id", "age_band": "child_cat_id"}
    )
    counts_df = aggregate_intervals(
        intervals_df, ["group_cat_id", "child_cat_id"], days, count="child_cnt"
    )
    for prefix in ("group_cat", "child_cat"):
        counts_df = _add_lookup_name(
            register, counts_df, "age_category", f"{prefix}_id", f"{prefix}_name"
        )
    return days.expand(counts_df).select(
        "date",
        "group_cat_id",
        "group_cat_name",
        "child_cat_id",
        "child_cat_name",
        "child_cnt",
    )


def privilege_report(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count waiting children per municipality and privilege at each recent month start, with their queue share."""
    days = dates.recent.month_starts
    register = Register(spark, source, dates).on(days).sharing("waiting")
    counts_df = aggregate_intervals(
        queue.expand_by_privilege(register),
        ["mo_id", "privilege_id"],
        days,
        count="child_cnt",
    )
    totals_df = aggregate_intervals(
        register.with_municipality(register.waiting), ["mo_id"], days, count="waiting"
    )
    joined_df = join_null_safe(
        days.expand(counts_df), days.expand(totals_df), ["date", "mo_id"]
    )
    enriched_df = _add_lookup_name(
        register, joined_df, "privilege", "privilege_id", "priv_name"
    )
    return _add_municipality_name(register, enriched_df).selectExpr(
        "date",
        "moID",
        "MO_name",
        "privilege_id",
        "priv_name",
        "child_cnt",
        "child_cnt / waiting AS queue_share",
    )


def queue_status_alignment(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Combine the monthly and daily queue status counts, with nulls where a table has no matching row.

    The tables overlap only on month starts, which are aggregated as intervals. This avoids grouping or
    shuffling daily rows.
    """
    register = Register(spark, source, dates).sharing("waiting_by_status")
    tables = (QUEUE_STATUS_MONTH_START, QUEUE_STATUS_DAILY)
    month_starts = QUEUE_STATUS_MONTH_START.days(dates)
    monthly_df, daily_df = (
        table.intervals(register).withColumnRenamed("children", table.headcount)
        for table in tables
    )
    daily_df = materialize(daily_df)
    count_cols = [table.headcount for table in tables]
    overlap_df = month_starts.expand(
        aggregate_intervals(
            union_by_name([monthly_df, daily_df]),
            queue.STATUS_KEYS,
            month_starts,
            count_cols,
        )
    )
    daily_only_df = (
        QUEUE_STATUS_DAILY.days(dates)
        .expand(daily_df)
        .filter(~month_starts.holds(col("date")))
    )
    shared_cols = [
        col(src).alias(dst)
        for dst, src in QUEUE_STATUS_DAILY.columns.items()
        if dst not in count_cols
    ]
    return union_by_name([overlap_df, daily_only_df]).select(*shared_cols, *count_cols)


def _add_municipality_name(register: Register, df: DataFrame) -> DataFrame:
    names_df = register.feed("municipalities").selectExpr("mo_id", "name AS MO_name")
    return df.join(names_df, "mo_id", "left").withColumnRenamed("mo_id", "moID")


def _add_lookup_name(
    register: Register, df: DataFrame, kind: str, join_key: str, name_col: str
) -> DataFrame:
    return df.join(register.dictionary(kind).toDF(join_key, name_col), join_key, "left")
