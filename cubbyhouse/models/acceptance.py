"""Predict the probability that a family accepts a referral. All features are known when the referral is issued."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from cubbyhouse.analysis.referrals import get_referral_outcomes
from cubbyhouse.functions.ages import age_in_months
from cubbyhouse.functions.periods import date_literal
from cubbyhouse.models.features import feature_vector
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.scratch import materialize

FEATURES = {
    "first choice": "wish_rank = 1",
    "a kindergarten that was not wished": "wish_rank IS NULL AND unit_id IS NOT NULL",
    "no kindergarten named": "unit_id IS NULL",
    "private kindergarten": "is_private = 1",
    "privilege": "priv_status",
    "child under eighteen months": "age_months < 18",
    "child under two": "age_months < 24",
    "over two months before the preferred start": "datediff(pref_date, referral_date) > 60",
}


def referral_acceptance_model(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Fit a logistic regression to referrals answered before the cutoff and score those issued on or after it."""
    register = Register(spark, source, dates)
    cutoff = date_literal(dates.cutoff)
    features_df = (
        get_referral_outcomes(register)
        .join(register.applications, "application_id", "left")
        .join(register.feed("kindergartens"), "unit_id", "left")
        .transform(register.with_privilege)
        .transform(register.with_birthdate)
        .withColumn("age_months", age_in_months(col("birthdate"), col("referral_date")))
        .withColumn("trains", date_add("referral_date", "answer_days") < cutoff)
        .select(
            "application_id",
            "seq",
            "referral_date",
            "accepted",
            "trains",
            feature_vector(FEATURES),
        )
    )
    examples_df = materialize(features_df)

    test_df = examples_df.filter(col("referral_date") >= cutoff)
    train_df = examples_df.filter("trains").withColumn(
        "label", col("accepted").cast("double")
    )
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        scored_df = model.transform(test_df).withColumn(
            "p_accept", vector_to_array(col("probability"))[1]
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed acceptance rate.
        acceptance_rate = train_df.selectExpr(
            "(count_if(accepted) + 1) / (count(*) + 2)"
        ).first()[0]
        scored_df = test_df.withColumn("p_accept", lit(acceptance_rate))
    return scored_df.select("application_id", "seq", "accepted", "p_accept")
