"""Reconcile daily totals across the attendance tables and across the queue tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import coalesce_zero, union_by_name
from cubbyhouse.plans.publishing import load_stored_spells
from cubbyhouse.plans.register import Register
from cubbyhouse.report.facts import STORED_FACTS
from cubbyhouse.report.model import REPORT_FACTS
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.warehouse import Warehouse

# Aggregate expressions for the daily totals of each report table.
TOTALS = {
    "Child_groups": {"in_groups": "sum(g_child_visiting)"},
    "Child_ages": {
        "by_age": "sum(child_visitng_a)",
        "without_unit": "sum(child_visitng_a) FILTER (WHERE unitID IS NULL)",
    },
    "Visiting_priv": {"by_privilege": "sum(ch_vistiting_priv)"},
    "Child_quene": {"queue_rows": "count(*)"},
    "Child_quene_allday": {"queue_by_status": "sum(child_cnt_allday)"},
    "Declaration_total_priv": {"queue_by_priv": "sum(total_decl_cnt)"},
}
CONSISTENCY_CONDITION = """
    by_age = in_groups + without_unit AND by_privilege = by_age
    AND queue_rows = queue_by_status AND queue_rows = queue_by_priv
"""


def reconcile(
    spark: SparkSession, tables: Mapping[str, DataFrame], date_range: DateRange
) -> DataFrame:
    """Return one row per date in ``date_range`` with each table's totals and a ``consistent`` flag."""
    totals = [
        tables[table]
        .filter(date_range.holds(col("date")))
        .groupBy("date")
        .agg(*[expr(agg_expr).alias(name) for name, agg_expr in measures.items()])
        for table, measures in TOTALS.items()
    ]
    measure_names = [name for measures in TOTALS.values() for name in measures]
    daily = (
        union_by_name([date_range.spine(spark), *totals])
        .groupBy("date")
        .agg(*[coalesce_zero(F.sum(n)).alias(n) for n in measure_names])
    )
    return daily.withColumn("consistent", expr(CONSISTENCY_CONDITION))


def report_reconciliation(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Reconcile daily totals since the cutoff, using the warehouse if given or else freshly computed tables.

    Stored tables are never recomputed. If one is missing or incomplete, a ``StaleTableError`` naming it is raised.
    """
    register = Register(spark, source, replace(dates, first_day=dates.recent.first))
    if warehouse:
        tables = _load_stored_tables(register, Warehouse(spark, warehouse))
    else:
        register = register.sharing("attending", "waiting_by_status")
        tables = {name: REPORT_FACTS[name].rows(register) for name in TOTALS}
    return reconcile(spark, tables, dates.recent)


def _load_stored_tables(
    register: Register, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Read the fact tables from the warehouse, deriving unmaterialized ones from its stored spells."""
    spells = load_stored_spells(register, warehouse, ["waiting_by_status"])
    tables = {}
    for name in TOTALS:
        fact = REPORT_FACTS[name]
        is_stored = fact in STORED_FACTS or warehouse.dated(fact.name).exists()
        tables[name] = (
            fact.read(warehouse, register.dates) if is_stored else fact.rows(spells)
        )
    return tables
