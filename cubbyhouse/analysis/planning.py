"""Capacity planning for group changes and the September intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count_if, lit

from cubbyhouse.functions.ages import age_in_months
from cubbyhouse.functions.periods import SCHOOL_FIRST_MONTH, date_literal, year_start
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.relational import coalesce_zero, union_by_name
from cubbyhouse.operators.totals import drill_across
from cubbyhouse.plans import attendance
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates

# Children who have reached this age by 1 September are expected to start school.
SCHOOL_AGE_MONTHS = 78


def group_change_demand(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count requests to join or leave each group per recent day, and how many could join immediately.

    ``free_places`` and ``grantable`` are null while the group's capacity is unknown.
    """
    register = Register(spark, source, dates).on(dates.recent).sharing("attending")
    requests = register.group_changes.selectExpr(
        "stack(2, to_group_id, 1, 0, group_id, 0, 1) AS (group_id, asking_in, asking_out)",
        START,
        END,
    )
    free_capacity = attendance.place_ledger(register).selectExpr(
        "group_id", START, END, "free_places", "int(places IS NOT NULL) AS known"
    )
    group_totals = drill_across(
        [requests, free_capacity], ["group_id"], register.days
    ).filter("asking_in + asking_out > 0")
    capacity_exprs = {
        "free_places": "free_places",
        "grantable": "least(asking_in, greatest(free_places, 0))",
    }
    group_demand = group_totals.withColumns(
        {
            name: F.expr(f"IF(known > 0, {expr}, NULL)")
            for name, expr in capacity_exprs.items()
        }
    )
    return register.days.expand(group_demand.drop("known"))


def intake_outlook(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Compare current capacity with projected demand on the next 1 September, per municipality.

    Attending children who reach school age by then count as ``leaving`` and the rest as ``staying``.
    Waiting children below school age count as ``due`` unless their preferred start date is later.
    ``shortfall`` is the number of staying and due children in excess of capacity. Groups with unknown
    capacity are counted separately in ``unsized_groups``. Children staying in those groups
    (``staying_unsized``) keep their places and are excluded from the shortfall.
    """
    register = Register(spark, source, dates).on(dates.today)
    intake_date = add_months(
        year_start(date_literal(dates.load_date), SCHOOL_FIRST_MONTH), 12
    )
    is_school_age = coalesce(
        age_in_months(col("birthdate"), intake_date) >= SCHOOL_AGE_MONTHS, lit(False)
    )
    is_due = ~is_school_age & (coalesce("pref_date", intake_date) <= intake_date)
    attending = register.with_birthdate(
        register.attending.filter("unit_id IS NOT NULL")
    )
    is_capacity_unknown = col("max_count").isNull()
    supply_and_demand = union_by_name(
        [
            register.days.clip(register.groups).select(
                "unit_id", "max_count", is_capacity_unknown.alias("unsized_groups")
            ),
            attending.select(
                "unit_id",
                (~is_school_age).alias("staying"),
                is_school_age.alias("leaving"),
                (~is_school_age & is_capacity_unknown).alias("staying_unsized"),
            ),
            register.with_birthdate(register.waiting).select(
                "unit_id", is_due.alias("due")
            ),
        ]
    )
    flag_cols = ("staying", "leaving", "due", "unsized_groups", "staying_unsized")
    count_exprs = [count_if(name).alias(name) for name in flag_cols]
    return (
        register.with_municipality(supply_and_demand)
        .groupBy(intake_date.alias("intake_date"), col("mo_id").alias("moID"))
        .agg(coalesce_zero(F.sum("max_count")).alias("places"), *count_exprs)
        .withColumn(
            "shortfall", F.expr("greatest(staying - staying_unsized + due - places, 0)")
        )
    )
