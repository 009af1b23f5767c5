"""Forecast each kindergarten's queue length for the twelve month starts after the pinned day.

The model combines seasonality with reversion to the queue's own long-run mean:

    forecast = latest + season * latest + pull * (expanding mean - latest)

A single kindergarten's series is too short and noisy to fit, so ``season`` and ``pull`` are fitted per
horizon on data pooled across all kindergartens, using origins in the same month of earlier years.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, array, avg, col, expr, lead, month, when

from cubbyhouse.functions.periods import date_literal
from cubbyhouse.operators.days import START
from cubbyhouse.operators.totals import densify_counts
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.scratch import materialize

HORIZON_MONTHS = 12
# With little history, this penalty shrinks both coefficients to near zero, giving a naive last-value forecast.
RIDGE_PENALTY = 10.0


def queue_forecast(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return forecasts based on the month starts up to the pinned day, alongside the ``actual`` queue length."""
    origin = dates.pinned_day.replace(day=1)
    forecast_dates = replace(dates, load_date=origin.replace(year=origin.year + 1))
    register = (
        Register(spark, source, forecast_dates)
        .on(forecast_dates.history.month_starts)
        .sharing("waiting")
    )
    observed_df = register.waiting.filter(
        col("unit_id").isNotNull() & (col(START) <= date_literal(origin))
    )
    series_df = register.days.expand(
        densify_counts(
            register.waiting, observed_df, "unit_id", register.days, "latest"
        )
    )

    examples_df = materialize(
        _build_training_examples(series_df).filter(month("origin") == origin.month)
    )
    coefficients_df = _fit_ridge(
        examples_df.filter(col("date") <= date_literal(origin))
    )
    forecast = expr("greatest(latest + coalesce(season * latest + pull * gap, 0D), 0D)")
    actual = when(col("date") <= date_literal(dates.load_date), col("actual"))
    scoring_df = examples_df.filter(col("origin") == date_literal(origin)).join(
        coefficients_df, "horizon", "left"
    )
    return scoring_df.select(
        "unit_id", "date", actual.alias("actual"), forecast.alias("forecast")
    )


def _build_training_examples(series_df: DataFrame) -> DataFrame:
    """Return one row per kindergarten, origin and horizon, with the features as of the origin and the target value."""
    unit_window = Window.partitionBy("unit_id").orderBy("date")
    future_values = array(
        *[
            lead("latest", months).over(unit_window)
            for months in range(1, HORIZON_MONTHS + 1)
        ]
    )
    features_df = series_df.withColumns(
        {
            "gap": avg("latest").over(unit_window) - col("latest"),
            "following": future_values,
        }
    )
    examples_df = features_df.selectExpr(
        "unit_id",
        "date AS origin",
        "latest",
        "gap",
        "posexplode(following) AS (horizon, actual)",
    )
    return examples_df.withColumn("date", add_months("origin", col("horizon") + 1))


def _fit_ridge(train_df: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression per horizon. Variance grows with the count, so large queues are down-weighted."""
    # Terms of the normal equations, where l is latest, g is gap and y is the target (actual - latest).
    products = {
        "ll": "latest * latest",
        "lg": "latest * gap",
        "gg": "gap * gap",
        "ly": "latest * (actual - latest)",
        "gy": "gap * (actual - latest)",
    }
    weighted_sums = [
        expr(f"sum({product} / (1 + latest))").alias(name)
        for name, product in products.items()
    ]
    sums_df = train_df.groupBy("horizon").agg(*weighted_sums)
    return sums_df.withColumns(
        {name: col(name) + RIDGE_PENALTY for name in ("ll", "gg")}
    ).selectExpr(
        "horizon",
        "(ly * gg - gy * lg) / (ll * gg - lg * lg) AS season",
        "(gy * ll - ly * lg) / (ll * gg - lg * lg) AS pull",
    )
