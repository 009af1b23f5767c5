"""Dimension tables: the calendar, kindergartens, municipalities and lookup tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    lit,
    month,
    months_between,
    struct,
    year,
)

from cubbyhouse.functions import formats, periods
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import coalesce_zero, union_by_name
from cubbyhouse.plans import attendance
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates

# Scheduler task name of the nightly load. Its first three letters are Cyrillic.
LOAD_TASK = "ЭДС_load_declarations"
# The report's blank row labels, which differ only in length, with their display positions.
DISPLAY_ORDER = ((" ", 1), ("  ", 3), ("    ", 4), ("   ", 2))


def build_calendar(spark: SparkSession, first_day: date, today: date) -> DataFrame:
    """Build one row per day from ``first_day`` through the day after ``today``, with the report's period columns."""
    day = col("date")
    first_quarter = periods.quarter_start(periods.date_literal(first_day))
    quarter_number = months_between(periods.quarter_start(day), first_quarter) / 3 + 1
    date_spine_df = DateRange(first_day, today + timedelta(days=1)).spine(spark)
    return date_spine_df.select(
        day,
        year(day).alias("ONLYYEAR"),
        periods.fiscal_year(day).alias("YEAR"),
        formats.month_label(day).alias("MONTH"),
        formats.month_year_label(day).alias("MMYYYY"),
        month(day).alias("MONTHID"),
        formats.month_end_label(day).alias("MONTH_ON_ENDDATE"),
        dayofmonth(day).alias("DAY"),
        formats.day_month_label(day).alias("DDMM"),
        formats.quarter_label(day).alias("QuarterName"),
        periods.fiscal_quarter(day).alias("Quarter"),
        quarter_number.cast("int").alias("QID"),
        periods.school_year(day).alias("school_year"),
    )


def select_unit_attributes(kindergartens_df: DataFrame) -> DataFrame:
    """Select the kindergarten attributes, aliased to the report's column names."""
    return kindergartens_df.selectExpr(
        "unit_id AS unitID",
        "mo_id AS moID",
        "unit_name AS unitName",
        "unit_status AS unitStatus",
        "is_private AS private",
        "okrug AS Okrug",
    )


def build_units(register: Register) -> DataFrame:
    """Build the kindergarten dimension, with pupil and place counts as of the load date."""
    counts_df = attendance.occupancy(register.on(register.dates.today), ["unit_id"])
    units_df = select_unit_attributes(register.feed("kindergartens"))
    return units_df.join(
        counts_df.withColumnRenamed("unit_id", "unitID"), "unitID", "left"
    ).select(
        *units_df.columns,
        coalesce_zero("attending").alias("pupil_count"),
        coalesce_zero("places").alias("place_count"),
    )


def build_lookup_tables(register: Register) -> dict[str, DataFrame]:
    """Build the five lookup tables, keyed by report table name.

    Age categories appear twice so that the group's and the child's can be filtered independently. The
    columns of ``types`` are prefixed with the table name so that they do not link to any other table.
    """
    display_order = array(
        *[struct(lit(label), lit(position)) for label, position in DISPLAY_ORDER]
    )
    return {
        "Child_groups1": register.dictionary("age_category").toDF(
            "age_cat_id_cv", "name_age_cat_id_cv"
        ),
        "Child_age1": register.dictionary("age_category").toDF(
            "age_cat_id_a", "name_age_cat_id_a"
        ),
        "Children_priv_dict": register.dictionary("privilege").toDF(
            "privilege_id", "priv_name"
        ),
        "Entity_unit": register.feed("kindergartens").selectExpr(
            "legal_id", "unit_id AS unitID"
        ),
        "types": register.spark.tvf.inline(display_order).toDF(
            "types.type", "types.pos"
        ),
    }


def build_report_calendar(register: Register) -> DataFrame:
    """Build the report calendar, using the latest scheduler run date as today and falling back to the load date."""
    latest_run_date = (
        register.feed("load_tasks").agg(F.max("last_run").cast("date")).first()[0]
    )
    return build_calendar(
        register.spark,
        register.dates.first_day,
        latest_run_date or register.dates.load_date,
    )


def build_municipalities(register: Register) -> DataFrame:
    """Build the municipality dimension with the report's column names."""
    return register.feed("municipalities").selectExpr(
        "mo_id AS moID",
        "name AS MO_name",
        "ratingmo_pokazatel",
        "adm_id",
        "detsad_id",
        "detsad_alg_flag",
        "map_id AS ID",
        "control_unit_id",
    )


def get_scheduled_runs(register: Register) -> DataFrame:
    """Return the last run time of each scheduler task whose name exactly matches ``LOAD_TASK``."""
    return (
        register.feed("load_tasks")
        .filter(col("name") == LOAD_TASK)
        .selectExpr("last_run AS lastRun")
    )


def calendar_dim(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the report calendar, using the latest scheduler run date as today and falling back to the load date."""
    return build_report_calendar(Register(spark, source, dates))


def unit_dim(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return all kindergartens regardless of status, with pupil and place counts as of the load date."""
    return build_units(Register(spark, source, dates))


def municipality_dim(spark: SparkSession, source: str) -> DataFrame:
    """Return the municipality dimension with the report's column names."""
    return build_municipalities(Register(spark, source))


def report_dictionaries(spark: SparkSession, source: str) -> DataFrame:
    """Register the five lookup tables as temp views and return the union of their rows."""
    tables = build_lookup_tables(Register(spark, source))
    column_overrides = {"Entity_unit": ("legal_id", "id"), "types": ("label", "id")}
    normalized_dfs = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        normalized_dfs.append(
            df.toDF(*column_overrides.get(name, ("id", "label"))).withColumn(
                "table_name", lit(name)
            )
        )
    return union_by_name(normalized_dfs).select("table_name", "id", "label", "legal_id")


def last_upload(spark: SparkSession, source: str) -> DataFrame:
    """Return the load's last run time, one row per scheduler task whose name exactly matches ``LOAD_TASK``."""
    return get_scheduled_runs(Register(spark, source))
