"""Validate the raw feeds and copy invalid rows to a quarantine table, leaving the load inputs unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from cubbyhouse.operators.relational import (
    with_membership_flag,
    coalesce_zero,
    union_by_name,
)
from cubbyhouse.plans.register import Register
from cubbyhouse.sources.warehouse import Warehouse

QUARANTINE = "quarantine"

# A rule takes a feed's distinct rows, with their occurrence count in ``copies``. It returns those rows,
# possibly with extra columns, and an expression for the number of occurrences that violate the rule.
Rule = Callable[[DataFrame, Register], tuple[DataFrame, Column]]


def _check_duplicates(rows: DataFrame, register: Register) -> tuple[DataFrame, Column]:
    return rows, col("copies") - 1


def _foreign_key_rule(key: str, parent_feed: str) -> Rule:
    def rule(rows: DataFrame, register: Register) -> tuple[DataFrame, Column]:
        return with_membership_flag(
            rows, register.feed(parent_feed), key, f"in_{parent_feed}"
        ), _violation_count(f"in_{parent_feed} = 0")

    return rule


def _date_range_rule(start_col: str, end_col: str) -> Rule:
    return lambda rows, register: (
        rows,
        _violation_count(f"{start_col} IS NULL OR {start_col} > {end_col}"),
    )


def _check_birthdate(rows: DataFrame, register: Register) -> tuple[DataFrame, Column]:
    birthdates = register.children.select(
        "child_id", "birthdate", lit(True).alias("listed")
    )
    invalid_condition = (
        "listed AND (birthdate IS NULL OR birthdate > CAST(created_at AS DATE))"
    )
    return rows.join(birthdates, "child_id", "left"), _violation_count(
        invalid_condition
    )


def _violation_count(condition: str) -> Column:
    return when(expr(condition), col("copies")).otherwise(0)


_APPLICATION_FK_RULE = _foreign_key_rule("application_id", "applications")
_CHILD_FK_RULE = _foreign_key_rule("child_id", "children")
_UNIT_FK_RULE = _foreign_key_rule("unit_id", "kindergartens")

RULES: dict[str, dict[str, Rule]] = {
    "placements": {
        "repeat": _check_duplicates,
        "no_child": _CHILD_FK_RULE,
        "no_group": _foreign_key_rule("group_id", "group_history"),
        "bad_dates": _date_range_rule("start_date", "end_date"),
    },
    "group_history": {
        "repeat": _check_duplicates,
        "no_unit": _UNIT_FK_RULE,
        "bad_dates": _date_range_rule("valid_from", "valid_to"),
    },
    "movements": {
        "repeat": _check_duplicates,
        "no_child": _CHILD_FK_RULE,
        "bad_dates": _date_range_rule("request_date", "close_date"),
    },
    "applications": {"no_child": _CHILD_FK_RULE, "bad_birthdate": _check_birthdate},
    "application_statuses": {
        "repeat": _check_duplicates,
        "no_application": _APPLICATION_FK_RULE,
    },
    "application_wishes": {
        "repeat": _check_duplicates,
        "no_application": _APPLICATION_FK_RULE,
        "no_unit": _UNIT_FK_RULE,
    },
    "application_privileges": {
        "repeat": _check_duplicates,
        "no_application": _APPLICATION_FK_RULE,
    },
}


def find_rule_violations(register: Register, feed: str) -> DataFrame:
    """Return one row per rule and distinct violating row, with the ``record`` as JSON and its ``occurrences``."""
    raw = register.feed(feed)
    if "repeat" in RULES[feed]:
        rows = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    else:
        rows = raw.withColumn("copies", lit(1))
    rule_results = []
    for name, rule in RULES[feed].items():
        rows, occurrences = rule(rows, register)
        rule_results.append(
            struct(
                lit(name).alias("rule"), occurrences.cast("bigint").alias("occurrences")
            )
        )
    record = to_json(
        struct(*raw.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    violations = rows.select(*raw.columns, inline(array(*rule_results))).filter(
        "occurrences > 0"
    )
    return violations.select(
        lit(feed).alias("feed"), "rule", record.alias("record"), "occurrences"
    )


def feed_validation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine duplicate rows, orphaned foreign keys and invalid dates, and return counts per rule.

    A missing or mistyped column raises ``SchemaError`` before anything is written.
    """
    register = Register(spark, source)
    violations = union_by_name(find_rule_violations(register, feed) for feed in RULES)
    quarantine = Warehouse(spark, warehouse).store(QUARANTINE, violations)
    violation_counts = quarantine.groupBy("feed", "rule").agg(
        F.sum("occurrences").alias("bad_rows")
    )
    checked_counts = union_by_name(
        register.feed(feed)
        .select(count("*").alias("checked_rows"))
        .select(
            lit(feed).alias("feed"),
            explode(lit(list(rules))).alias("rule"),
            "checked_rows",
        )
        for feed, rules in RULES.items()
    )
    return checked_counts.join(violation_counts, ["feed", "rule"], "left").withColumn(
        "bad_rows", coalesce_zero("bad_rows")
    )
