"""Export the placement register as CSV using the report's Russian locale formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from cubbyhouse.functions import formats
from cubbyhouse.plans.register import Register
from cubbyhouse.sources.scratch import new_scratch_path

DAY_RATE = Decimal("87.35")
# Use a semicolon delimiter because the formatted amounts contain commas.
CSV_OPTIONS = {"header": "true", "sep": ";", "encoding": "UTF-8"}


def format_placements(placements: DataFrame, day_rate: Decimal = DAY_RATE) -> DataFrame:
    """Format each placement's start date, update time, duration and fee as strings, preserving nulls."""
    start_date = col("start_date")
    updated_at = col("updated_at")
    duration_days = datediff("end_date", start_date)
    return placements.select(
        "placement_id",
        formats.date_text(start_date).alias("start_text"),
        formats.weekday_label(start_date).alias("weekday"),
        formats.timestamp_text(updated_at).alias("updated_text"),
        formats.time_text(updated_at).alias("time_text"),
        formats.number_text(duration_days).alias("days_text"),
        formats.money_text(duration_days * lit(day_rate)).alias("fee_text"),
    )


def localized_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day_rate: Decimal = DAY_RATE,
) -> DataFrame:
    """Write the current placements as CSV to the new folder ``target`` and read them back."""
    target = target or new_scratch_path(spark, "export")
    formatted = format_placements(Register(spark, source).placements, day_rate)
    formatted.write.options(**CSV_OPTIONS).csv(target)
    return spark.read.schema(formatted.schema).options(**CSV_OPTIONS).csv(target)
