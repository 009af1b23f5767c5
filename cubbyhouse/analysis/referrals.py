"""Analyses of referrals (offers of a place): outcomes, wait times and queue-order violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    product,
    struct,
    when,
)

from cubbyhouse.functions.periods import date_literal, school_year
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.ordering import assign_range_slices, with_next_row
from cubbyhouse.operators.precedence import count_ahead
from cubbyhouse.operators.quantiles import histogram_summary
from cubbyhouse.operators.temporal_joins import as_of_join
from cubbyhouse.plans.applications import (
    STATUS_ORDER,
    deduplicate_statuses,
    is_open,
    queue_rank,
    rank_wishes,
    get_referrals,
)
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates


def get_referral_outcomes(register: Register) -> DataFrame:
    """Return each referral with its kindergarten's preference rank and the application's next status."""
    status_events = assign_range_slices(
        deduplicate_statuses(register.statuses), ["application_id", *STATUS_ORDER]
    )
    referrals = with_next_row(
        status_events, ["application_id"], STATUS_ORDER, ["status"]
    ).filter("status = 'referred'")
    return referrals.join(
        rank_wishes(register.wishes), ["application_id", "unit_id"], "left"
    ).selectExpr(
        "application_id",
        "seq",
        "status_date AS referral_date",
        "unit_id",
        "wish_rank",
        "next.status AS outcome",
        "datediff(next.status_date, status_date) AS answer_days",
        "IF(next IS NULL, NULL, next.status <=> 'enrolled') AS accepted",
    )


def with_first_referral(register: Register, applications: DataFrame) -> DataFrame:
    """Add the ``first_referral`` date and ``wait_days`` since filing. Both are null if never referred."""
    referrals = register.statuses.filter("status = 'referred'")
    first_referrals = referrals.groupBy("application_id").agg(
        F.min("status_date").alias("first_referral")
    )
    joined = applications.join(first_referrals, "application_id", "left")
    return joined.withColumn("wait_days", datediff("first_referral", "create_date"))


def referral_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return each referral's preference rank and outcome. A referral is accepted if the next status is ``enrolled``."""
    return get_referral_outcomes(Register(spark, source))


def referral_overtakes(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """For each referral, count the other children ranked ahead in that kindergarten's queue on the referral date."""
    register = Register(spark, source, dates).sharing("waiting_by_status")
    rank = queue_rank().alias("rank")
    queued = register.with_privilege(
        register.waiting_by_status.filter("status = 'queued' AND unit_id IS NOT NULL")
    )
    queued = queued.select("child_id", "unit_id", rank, START, END)
    referrals = get_referrals(register.statuses).filter(
        register.days.holds(col("referral_date"))
    )
    referrals = register.with_privilege(
        referrals.filter("unit_id IS NOT NULL").join(
            register.applications, "application_id"
        )
    )
    referrals = referrals.select(
        "application_id", "seq", "referral_date", "child_id", "unit_id", rank
    )

    # The referred child may rank ahead under another application, so exclude their own entry from the count.
    own_spells = queued.withColumnRenamed("rank", "own_rank")
    referrals = as_of_join(
        referrals, own_spells, ["child_id", "unit_id"], "referral_date", register.days
    )
    referrals = referrals.withColumn(
        "themselves", expr("IF(own_rank < rank, 1, 0)")
    ).drop("child_id", "own_rank")
    ahead_counts = count_ahead(
        referrals, queued, ["unit_id"], "rank", "referral_date", register.days, "ahead"
    )
    return ahead_counts.selectExpr(
        "application_id",
        "seq",
        "referral_date",
        "unit_id",
        "ahead - themselves AS overtaken",
    )


def wait_time_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact statistics of days from filing to first referral, by municipality, school year and privilege.

    Applications that were never referred, or were referred before they were filed, are excluded.
    """
    register = Register(spark, source)
    keys = ["moID", "school_year", "priv_status"]
    histogram = (
        with_first_referral(register, register.applications)
        .filter("wait_days >= 0")
        .transform(register.with_first_choice)
        .transform(register.with_privilege)
        .transform(register.with_municipality)
        .withColumns(
            {"moID": col("mo_id"), "school_year": school_year(col("first_referral"))}
        )
        .groupBy(*keys, "wait_days")
        .agg(count("*").alias("application_cnt"))
    )
    percentiles = {"median_days": 50, "p90_days": 90, "max_days": 100}
    summary = histogram_summary(
        histogram, keys, "wait_days", "application_cnt", percentiles
    )
    return summary.selectExpr(
        *keys, "application_cnt", "mean AS mean_days", *percentiles
    )


def referral_chances(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Estimate the probability of a first referral within ``days`` days of filing, by municipality and privilege.

    Using only completed waits underestimates wait times, because the longest waits are still ongoing.
    This Kaplan-Meier estimate treats applications that are still open, or were closed without a
    referral, as right-censored: they count as ``at_risk`` for as long as they were observed waiting.
    """
    register = Register(spark, source, dates)
    load_date = date_literal(dates.load_date)
    status_summary = (
        register.statuses.filter(col("status_date") <= load_date)
        .groupBy("application_id")
        .agg(
            expr("min(status_date) FILTER (WHERE status = 'referred')").alias(
                "referred_on"
            ),
            F.max(struct(*STATUS_ORDER, "status")).alias("last"),
        )
    )
    observation_end = coalesce(
        "referred_on", when(is_open(col("last.status")), load_date), "last.status_date"
    )
    duration_counts = (
        register.applications.join(status_summary, "application_id")
        .transform(register.with_first_choice)
        .transform(register.with_municipality)
        .transform(register.with_privilege)
        .groupBy(
            col("mo_id").alias("moID"),
            "priv_status",
            datediff(observation_end, "create_date").alias("days"),
        )
        .agg(count("*").alias("ended"), count("referred_on").alias("referred"))
        .filter("days >= 0")
    )
    stratum_window = Window.partitionBy("moID", "priv_status")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("ended").over(stratum_window.orderBy(desc("days")))
    ).filter("referred > 0")
    survival_prob = product(1 - col("referred") / col("at_risk")).over(
        stratum_window.orderBy("days")
    )
    return risk_table.select(
        "moID",
        "priv_status",
        "days",
        "at_risk",
        "referred",
        (1 - survival_prob).alias("chance"),
    )
