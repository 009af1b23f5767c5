"""Graph analyses of kindergartens linked by application preferences and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, lag, least

from cubbyhouse.functions.periods import date_literal, school_year
from cubbyhouse.operators.cooccurrence import top_cooccurring_items
from cubbyhouse.operators.days import END, START
from cubbyhouse.operators.graphs import (
    describe_components,
    find_roots,
    strongly_connected_components,
)
from cubbyhouse.operators.relational import top_n_per_key
from cubbyhouse.operators.temporal_joins import as_of_join
from cubbyhouse.operators.timelines import timeline_window
from cubbyhouse.operators.totals import pivot_interval_counts
from cubbyhouse.plans import transfers
from cubbyhouse.plans.applications import distinct_wishes
from cubbyhouse.plans.placements import build_placement_timelines
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.scratch import materialize


def get_completed_transfers(register: Register) -> DataFrame:
    """Return one row per placement that started by the load date and follows a placement in another kindergarten."""
    started_placements = build_placement_timelines(register.placements).filter(
        col(START) <= date_literal(register.dates.load_date)
    )
    group_units = register.groups.select("group_id", "unit_id", START, END)
    child_window = timeline_window(["child_id"])
    transitions = as_of_join(
        started_placements, group_units, ["group_id"], START, register.days
    ).select(
        "child_id",
        col(START).alias("transfer_date"),
        lag("unit_id").over(child_window).alias("from_unit_id"),
        col("unit_id").alias("to_unit_id"),
        (lag(END).over(child_window) == col(START)).alias("seamless"),
    )
    return transitions.filter("from_unit_id != to_unit_id")


def transfer_flows(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Count completed transfers per school year, origin and destination kindergarten.

    ``seamless_cnt`` counts transfers with no gap between placements.
    """
    return (
        get_completed_transfers(Register(spark, source, dates))
        .groupBy(
            school_year(col("transfer_date")).alias("school_year"),
            "from_unit_id",
            "to_unit_id",
        )
        .agg(
            F.count("*").alias("transfer_cnt"),
            count_distinct("child_id").alias("child_cnt"),
            count_if("seamless").alias("seamless_cnt"),
        )
    )


def mutual_transfer_pairs(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Return the kindergarten pairs with transfer requests in both directions at each month start."""
    days = dates.history.month_starts
    transfer_requests = transfers.expand_by_wish(
        Register(spark, source, dates).on(days)
    ).selectExpr(
        "least(unit_id, wished_unit_id) AS unit_a",
        "greatest(unit_id, wished_unit_id) AS unit_b",
        "IF(unit_id < wished_unit_id, 'a_to_b', 'b_to_a') AS direction",
        START,
        END,
    )
    counts = pivot_interval_counts(
        transfer_requests, ["unit_a", "unit_b"], days, "direction", ["a_to_b", "b_to_a"]
    )
    return days.expand(
        counts.withColumn("swaps", least("a_to_b", "b_to_a")).filter("swaps > 0")
    )


def co_wished_units(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Return, for each kindergarten, the top ``count`` others that co-occur with it in applications."""
    basket_items = distinct_wishes(Register(spark, source).wishes).selectExpr(
        "application_id AS basket", "unit_id AS item"
    )
    return top_cooccurring_items(basket_items, count).toDF(
        "unit_id", "partner_rank", "other_unit_id", "shared_cnt", "overlap"
    )


def transfer_areas(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Cluster kindergartens into planning areas by linking each to the partner it has the most transfers with."""
    register = Register(spark, source, dates)
    units = register.feed("kindergartens").select("unit_id")
    symmetric_edges_expr = "stack(2, from_unit_id, to_unit_id, to_unit_id, from_unit_id) AS (unit_id, partner_id)"
    transfer_counts = (
        get_completed_transfers(register)
        .selectExpr(symmetric_edges_expr)
        .groupBy("unit_id", "partner_id")
        .count()
        .join(units, "unit_id", "left_semi")
        .join(units.toDF("partner_id"), "partner_id", "left_semi")
    )
    top_partners = top_n_per_key(
        transfer_counts, ["unit_id"], [desc("count"), "partner_id"], 1, "rank"
    )
    partners = materialize(
        units.join(top_partners.select("unit_id", "partner_id"), "unit_id", "left")
    )

    # Transfer counts are symmetric and ties are broken by the lower ID, so every chain of partner links
    # ends in a two-node cycle. Making the lower ID the root breaks the cycle and yields a forest.
    forest = partners.join(
        partners.toDF("partner_id", "their_partner_id"), "partner_id", "left"
    ).selectExpr(
        "unit_id AS node",
        "IF(their_partner_id = unit_id, least(unit_id, partner_id), coalesce(partner_id, unit_id)) AS parent",
    )
    return partners.join(
        describe_components(find_roots(forest)).toDF("unit_id", "area_id", "area_size"),
        "unit_id",
    )


def exchange_circles(
    spark: SparkSession, source: str, dates: ReportDates = DEFAULT_DATES
) -> DataFrame:
    """Find the strongly connected components of the transfer request graph on the load date.

    Requests between kindergartens in the same component could be satisfied by cyclic swaps.
    """
    transfer_requests = transfers.expand_by_wish(
        Register(spark, source, dates).on(dates.today)
    )
    components = strongly_connected_components(
        transfer_requests.selectExpr("unit_id AS source", "wished_unit_id AS target")
    )
    return describe_components(components).toDF("unit_id", "circle_id", "circle_size")
