"""Predict how many days an application will wait for its first referral.

Places are offered around the preferred start date, so most of the wait is the lead time the family
requested. The remainder is a delay that depends on privilege status and demand for the first choice.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from cubbyhouse.analysis.referrals import with_first_referral
from cubbyhouse.functions.periods import date_literal
from cubbyhouse.models.features import feature_vector
from cubbyhouse.operators.relational import join_null_safe
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.scratch import materialize

FEATURES = {
    "lead": "lead",
    "no usable preferred start": "lead IS NULL",
    "days short of the usual notice": "greatest(90 - lead, 0)",
    "days until the child is three, without a lead": (
        "IF(lead IS NULL, least(greatest(1096 - datediff(create_date, birthdate), 0), 1096), 0)"
    ),
    "privilege": "priv_status",
    "delay at the first choice": "unit_delay",
    "delay at the first choice, with a privilege": "unit_delay * priv_status",
}
# Shrink each kindergarten's mean delay towards zero by adding this many zero-delay pseudo-observations.
PRIOR_REFERRALS = 10
# Clip delays at a year and floor residuals at two weeks; values beyond that add nothing about a typical wait.
MAX_DELAY_DAYS = 365
MIN_RESIDUAL_DAYS = 14
IRLS_ITERATIONS = 2


def wait_time_model(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Train on applications first referred before the cutoff and predict the wait time for all others."""
    register = Register(spark, source, dates)
    enriched_df = (
        with_first_referral(register, register.applications)
        .transform(register.with_first_choice)
        .transform(register.with_privilege)
        .transform(register.with_birthdate)
    )
    lead_days = datediff("pref_date", "create_date")
    is_train = coalesce(col("first_referral") < date_literal(dates.cutoff), lit(False))
    labelled_df = materialize(
        enriched_df.withColumns(
            {"lead": when(lead_days >= 0, lead_days), "trains": is_train}
        )
    )
    examples_df = join_null_safe(
        labelled_df,
        _compute_unit_delays(labelled_df.filter("trains")),
        ["unit_id"],
        "left",
    )
    examples_df = materialize(
        examples_df.select(
            "application_id", "trains", "lead", "wait_days", feature_vector(FEATURES)
        )
    )

    train_df = examples_df.filter("trains")
    test_df = examples_df.filter("NOT trains")
    if not train_df.isEmpty():
        predictions_df = _fit_median_regression(train_df).transform(test_df)
    else:
        predictions_df = test_df.withColumn("prediction", col("lead"))
    return predictions_df.selectExpr(
        "application_id",
        "wait_days AS actual_days",
        "greatest(prediction, 0D) AS predicted_days",
    )


def _compute_unit_delays(train_df: DataFrame) -> DataFrame:
    delay = expr(
        f"least(greatest(wait_days - lead, -{MAX_DELAY_DAYS}), {MAX_DELAY_DAYS})"
    )
    smoothed_mean = F.sum(delay) / (count("*") + PRIOR_REFERRALS)
    return (
        train_df.filter("lead IS NOT NULL")
        .groupBy("unit_id")
        .agg(smoothed_mean.alias("unit_delay"))
    )


def _fit_median_regression(train_df: DataFrame) -> LinearRegressionModel:
    """Minimize absolute error by iteratively reweighted least squares (IRLS), for robustness to very long waits."""
    regression = LinearRegression(
        labelCol="wait_days", weightCol="weight", solver="normal", regParam=0.1
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(IRLS_ITERATIONS):
        residual = greatest(
            F.abs(col("prediction") - col("wait_days")), lit(MIN_RESIDUAL_DAYS)
        )
        model = regression.fit(
            model.transform(train_df)
            .withColumn("weight", 1 / residual)
            .drop("prediction")
        )
    return model
