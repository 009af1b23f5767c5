"""Cross-fact views: a daily drill-across, rollups by period and level, and the date-unit bridge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    array_size,
    bit_count,
    col,
    date_sub,
    datediff,
    expr,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    struct,
    trunc,
    when,
)

from cubbyhouse.functions import periods
from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.totals import drill_across
from cubbyhouse.plans import attendance, flows, queue
from cubbyhouse.plans.register import Register
from cubbyhouse.report import facts
from cubbyhouse.settings import DEFAULT_DATES, ReportDates

# Headcounts are semi-additive (across kindergartens but not days); flows are additive across both.
HEADCOUNTS = ("attending", "waiting")
FLOWS = ("applicants", "referrals")

# Facts that link to kindergartens, grouped by the population that must be non-empty for them to have a row.
FACTS_BY_POPULATION = {
    "groups": (
        facts.UNIT_CAPACITY,
        facts.GROUP_OCCUPANCY,
        facts.ATTENDANCE_DAILY,
        facts.ATTENDANCE_MONTH_START,
    ),
    "attending": (
        facts.ATTENDANCE_BY_AGE,
        facts.ATTENDANCE_BY_PRIVILEGE,
        facts.ATTENDANCE_BY_PRIVILEGE_RECENT,
    ),
    "transfers": (
        facts.TRANSFER_BY_AGE,
        facts.TRANSFER_MONTH_START,
        facts.TRANSFER_TOTAL,
    ),
    "waiting": (
        facts.QUEUE_DETAIL,
        facts.QUEUE_MONTH_START,
        facts.QUEUE_PINNED,
        facts.QUEUE_STATUS_DAILY,
        facts.QUEUE_STATUS_MONTH_START,
        facts.QUEUE_BY_PRIVILEGE,
    ),
    "wishing": (facts.DEMAND_BY_WISHED_UNIT,),
    "applicants": (facts.APPLICATIONS_BY_SOURCE,),
}


def build_unit_measures(register: Register) -> DataFrame:
    """Build a timeline of the report's main measures for each kindergarten."""
    return drill_across(
        [
            attendance.place_ledger(register).select(
                "unit_id", START, END, *attendance.OCCUPANCY_MEASURES
            ),
            _to_count_measure(register.waiting, "waiting"),
            _to_count_measure(queue.expand_by_wish(register), "wishing"),
            _to_count_measure(register.unit_changes, "transfers"),
            *_build_flows(register),
        ],
        ["unit_id"],
        register.days,
    )


def unit_day_overview(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return one row per recent day and kindergarten with attendance, places, queue, transfers and flows."""
    register = (
        Register(spark, source, dates)
        .on(dates.recent)
        .sharing("placed", "open_applications")
    )
    measures_df = build_unit_measures(register.sharing("attending", "waiting"))
    return register.days.expand(measures_df).withColumnRenamed("unit_id", "unitID")


def period_rollup(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return totals since the cutoff per month, quarter, fiscal year and school year, at four levels.

    The levels are kindergarten, district, municipality and grand total. Flows are summed. Headcounts are
    reported as the period's closing value and daily mean, with the period clipped to the reporting range.
    """
    days = dates.recent
    register = (
        Register(spark, source, dates)
        .on(days)
        .sharing("placed", "open_applications")
        .sharing("waiting")
    )
    measure_dfs = [
        attendance.place_ledger(register).select("unit_id", START, END, "attending"),
        _to_count_measure(register.waiting, "waiting"),
        # Adds no measure, but ensures that kindergartens appearing only in wishes still get a row.
        queue.expand_by_wish(register).select("unit_id", START, END),
        *_build_flows(register),
    ]
    hierarchy_df = register.feed("kindergartens").select("unit_id", "mo_id", "okrug")
    monthly_df = _aggregate_by_month(
        drill_across(measure_dfs, ["unit_id"], days), days
    ).join(hierarchy_df, "unit_id", "left")
    return _rollup_by_period_and_level(monthly_df, days)


def date_unit_bridge(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return each (date, kindergarten) pair present in any fact, with the number of facts containing it.

    Facts on the same population contain the same pairs within their date ranges, so a single
    pass over six populations covers all eighteen facts.
    """
    register = (
        Register(spark, source, dates)
        .sharing("placed", "open_applications")
        .sharing("attending", "waiting")
    )
    populations = {
        "groups": dates.history.clip(register.groups),
        "attending": register.attending,
        "transfers": register.unit_changes,
        "waiting": register.waiting,
        "wishing": queue.expand_by_wish(register),
        "applicants": facts.APPLICATIONS_BY_SOURCE.intervals(register),
    }
    measure_dfs = [
        _to_count_measure(df.filter("unit_id IS NOT NULL"), name)
        for name, df in populations.items()
    ]
    counts_df = DateRange().expand(drill_across(measure_dfs, ["unit_id"], DateRange()))
    presence_flags = [
        (col(name) > 0) & fact.days(dates).holds(col("date"))
        for name, population_facts in FACTS_BY_POPULATION.items()
        for fact in population_facts
    ]
    fact_count = array_size(array_remove(array(*presence_flags), False))
    return counts_df.select(
        "date", col("unit_id").alias("unitID"), fact_count.alias("fact_cnt")
    ).filter("fact_cnt > 0")


def _to_count_measure(spells_df: DataFrame, measure: str) -> DataFrame:
    return spells_df.select("unit_id", START, END, lit(1).alias(measure))


def _build_flows(register: Register) -> list[DataFrame]:
    return [
        flows.applicants_by_source(register).drop("source_id"),
        flows.referrals_by_unit(register),
    ]


def _aggregate_by_month(measures_df: DataFrame, days: DateRange) -> DataFrame:
    """Aggregate flows, child-days and closing headcounts (on the last reported day) by kindergarten and month."""
    is_closing_interval = date_sub(END, 1) == least(
        F.last_day("month"), periods.date_literal(days.last)
    )
    return (
        days.cut_by_month(measures_df)
        .groupBy("unit_id", "month")
        .agg(
            *[
                F.sum(when(is_closing_interval, col(name)).otherwise(0)).alias(
                    f"{name}_close"
                )
                for name in HEADCOUNTS
            ],
            *[
                F.sum(col(name) * datediff(END, START)).alias(name)
                for name in HEADCOUNTS + FLOWS
            ],
        )
    )


def _get_periods_for_month(month: Column) -> Column:
    period_specs = {
        "month": (month, 1),
        "quarter": (periods.quarter_start(month), 3),
        "fiscal_year": (periods.year_start(month, periods.FISCAL_FIRST_MONTH), 12),
        "school_year": (periods.year_start(month, periods.SCHOOL_FIRST_MONTH), 12),
    }
    return array(
        *[
            struct(
                lit(period_type).alias("period_type"),
                start.alias("period_start"),
                lit(months).alias("months"),
            )
            for period_type, (start, months) in period_specs.items()
        ]
    )


def _rollup_by_period_and_level(monthly_df: DataFrame, days: DateRange) -> DataFrame:
    first_day = greatest("period_start", periods.date_literal(days.first))
    last_day = least(
        date_sub(add_months("period_start", "months"), 1),
        periods.date_literal(days.last),
    )
    exploded_df = monthly_df.select(
        "*", inline(_get_periods_for_month(col("month")))
    ).withColumns(
        {
            "day_count": datediff(last_day, first_day) + 1,
            "closes": col("month") == trunc(last_day, "month"),
        }
    )
    period_cols = ["period_type", "period_start", "day_count"]
    hierarchy_cols = ["mo_id", "okrug", "unit_id"]
    level = get(
        lit(["unit", "district", "municipality", "all"]), bit_count(grouping_id())
    )
    closing_aggs = [
        F.sum(expr(f"IF(closes, {name}_close, 0)")).alias(f"{name}_close")
        for name in HEADCOUNTS
    ]
    sum_aggs = [F.sum(name).alias(name) for name in HEADCOUNTS + FLOWS]
    grouping_sets = [
        period_cols + hierarchy_cols[:depth] for depth in range(len(hierarchy_cols) + 1)
    ]
    totals_df = exploded_df.groupingSets(
        grouping_sets, *period_cols, *hierarchy_cols
    ).agg(level.alias("level"), *closing_aggs, *sum_aggs)
    return totals_df.selectExpr(
        "period_type",
        "period_start",
        "level",
        "mo_id AS moID",
        "okrug",
        "unit_id AS unitID",
        *[f"{name}_close" for name in HEADCOUNTS],
        *[f"{name} / day_count AS {name}_mean" for name in HEADCOUNTS],
        *FLOWS,
    )
