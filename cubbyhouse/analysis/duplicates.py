"""Entity resolution: detect duplicate child records by fuzzy name matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lower,
    regexp_replace,
    struct,
    trim,
)

from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.edits import find_single_edit_edges
from cubbyhouse.operators.graphs import connected_components
from cubbyhouse.operators.relational import (
    with_membership_flag,
    join_null_safe,
    union_by_name,
)
from cubbyhouse.plans.applications import FILING_ORDER, build_open_periods
from cubbyhouse.sources.feeds import read_feed
from cubbyhouse.sources.scratch import materialize


def normalize_name(name: Column) -> Column:
    """Lowercase the name, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(name), r"\p{IsWhite_Space}+", " "))


def with_person_id(records: DataFrame, key_col: str) -> DataFrame:
    """Add ``person``, the minimum ``key_col`` value in each connected component of matching records.

    Records match if they share a ``birthdate`` and their normalized ``full_name`` values are within
    Levenshtein distance 1, measured in code points. Records missing a birthdate or name never match.
    ``key_col`` must be unique.
    """
    normalized = records.withColumn("name", normalize_name(col("full_name")))
    is_matchable = expr("(birthdate IS NOT NULL AND name != '') IS TRUE")
    name_variants = materialize(
        normalized.filter(is_matchable)
        .groupBy("birthdate", "name")
        .agg(F.min(key_col).alias("node"))
    )
    components = connected_components(
        find_single_edit_edges(name_variants, "node", "name", ["birthdate"])
    )
    person_lookup = name_variants.join(components, "node", "left").withColumn(
        "person", coalesce("component", "node")
    )
    matched = join_null_safe(
        normalized.filter(is_matchable), person_lookup, ["birthdate", "name"]
    )
    return union_by_name(
        [matched, normalized.filter(~is_matchable).withColumn("person", col(key_col))]
    ).select(*records.columns, "person")


def find_duplicate_registrations(
    registrations: DataFrame, statuses: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each registration with the person's first application ID and their total and open registration counts.

    Open registrations are counted on ``as_of_date``. ``registrations`` must contain ``application_id``,
    ``created_at``, ``birthdate`` and ``full_name``.
    """
    resolved = with_person_id(registrations, "application_id").select(
        "person", *FILING_ORDER
    )
    flagged = materialize(
        with_membership_flag(
            resolved,
            build_open_periods(statuses, DateRange(as_of_date, as_of_date)),
            "application_id",
            "is_open",
        )
    )
    summary = flagged.groupBy("person").agg(
        F.min(struct(*FILING_ORDER))["application_id"].alias("first_application_id"),
        count("*").alias("registration_cnt"),
        F.sum("is_open").alias("open_cnt"),
    )
    return join_null_safe(
        flagged.select("application_id", "person"), summary, ["person"]
    ).drop("person")


def duplicate_children(spark: SparkSession, source: str) -> DataFrame:
    """Return likely duplicate child IDs, each mapped to the canonical (lowest) ID for that child."""
    resolved = with_person_id(read_feed(spark, source, "children"), "child_id")
    return resolved.filter("child_id != person").selectExpr(
        "child_id", "person AS first_child_id", "birthdate"
    )
