"""Associative filtering: propagate filters on any report field to all linked tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubbyhouse.operators.associations import TableLink, Selection
from cubbyhouse.operators.days import END, START, DateRange, events_to_intervals
from cubbyhouse.operators.relational import union_by_name
from cubbyhouse.operators.totals import compute_coverage
from cubbyhouse.plans.publishing import SPELL_TABLES, load_stored_spells
from cubbyhouse.plans.register import Register
from cubbyhouse.report import dimensions
from cubbyhouse.report.facts import QUEUE_STATUS_DAILY
from cubbyhouse.report.model import REPORT_FACTS, dimension_tables, register_of
from cubbyhouse.session import run_concurrently
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.runs import Run
from cubbyhouse.sources.scratch import materialize

# Active public kindergartens in the flagged municipalities, for one school year.
DEFAULT_FILTERS = {
    "detsad_alg_flag": (1,),
    "private": (0,),
    "unitStatus": ("open", "repair"),
    "school_year": ("2020-2021",),
}

STATUS_KEYS = ("unitID", "age_fdm_1", "q_status_fdm")
STATUS_FACTS = ("Child_quene_status_fdm", "Child_quene_allday")
UNIT_FACTS = tuple(
    name for name in REPORT_FACTS if name not in (*STATUS_FACTS, "Children_priv")
)

# Facts share the date and other keys, so they link through two bridge tables to keep the join graph a tree.
# The calendar, facts and bridges are interval tables, so links between them also match on date.
REPORT_LINKS = (
    TableLink("moid", "Units", ("moID",)),
    TableLink("Entity_unit", "Units", ("unitID",)),
    TableLink("Units", "unit_bridge", ("unitID",)),
    TableLink("CALENDAR", "unit_bridge"),
    *[
        TableLink(name, "unit_bridge", ("unitID",))
        for name in (*UNIT_FACTS, "status_bridge")
    ],
    *[TableLink(name, "status_bridge", STATUS_KEYS) for name in STATUS_FACTS],
    TableLink("Children_priv", "unit_bridge", ("moID",)),
    TableLink("Children_priv_dict", "Children_priv", ("privilege_id",)),
    TableLink("Child_groups1", "Child_groups", ("age_cat_id_cv",)),
    TableLink("Child_age1", "Child_ages", ("age_cat_id_a",)),
)


def build_linked_tables(register: Register) -> dict[str, DataFrame]:
    """Build the report's tables and bridges once, for reuse across selections over ``REPORT_LINKS``.

    Two facts have misnamed join keys and are linked by what the columns contain: ``unitID`` of
    ``Children_priv`` is treated as ``moID``, and ``age_by_create`` of ``Child_quene_age`` as ``unitID``.
    Facts are ordered last so that a shared field resolves to its dimension or bridge table.
    """
    register = register.sharing("placed", "open_by_status")
    return _assemble_linked_tables(
        register.sharing("attending", "waiting_by_status").sharing("unit_changes"), {}
    )


def load_linked_tables(run: Run, dates: ReportDates) -> dict[str, DataFrame]:
    """Load the ``build_linked_tables`` tables from a run's snapshot, without reading extracts or recomputing spells.

    Fact intervals maintained by the load are read directly. The other facts are aggregated from the stored spells.
    """
    stored_facts = {}
    for name, fact in REPORT_FACTS.items():
        intervals_table = run.tables.table(fact.intervals_name)
        days = fact.days(dates)
        if (
            complete_days := intervals_table.complete_days()
        ) and complete_days.includes(days):
            stored_facts[name] = fact.as_named(intervals_table.read(), days)
    return _assemble_linked_tables(
        load_stored_spells(register_of(run, dates), run.tables, SPELL_TABLES),
        stored_facts,
    )


def get_selected_rows(selection: Selection, name: str) -> DataFrame:
    """Return the rows of fact ``name`` that match the selection, at daily grain with the report's columns."""
    daily_df = (
        DateRange().expand(selection.rows(name)).withColumnRenamed("moID", "unitID")
    )
    return daily_df.select(*REPORT_FACTS[name].columns)


def _assemble_linked_tables(
    register: Register, stored_facts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def get_or_build_fact(name: str) -> DataFrame:
        return (
            stored_facts[name]
            if name in stored_facts
            else materialize(REPORT_FACTS[name].named_intervals(register))
        )

    tables = dimension_tables(register) | run_concurrently(
        {name: partial(get_or_build_fact, name) for name in REPORT_FACTS}
    )
    tables["Children_priv"] = tables["Children_priv"].withColumnRenamed(
        "unitID", "moID"
    )
    tables["Child_quene_age"] = tables["Child_quene_age"].selectExpr(
        "*", "age_by_create AS unitID"
    )

    tables["status_bridge"] = _build_bridge_table(
        [tables[name] for name in STATUS_FACTS], STATUS_KEYS
    )
    # Privilege rows with a null municipality are grouped with the rows that have a null kindergarten.
    no_municipality_df = (
        tables["Children_priv"]
        .filter("moID IS NULL")
        .withColumnRenamed("moID", "unitID")
    )
    unit_coverage_df = _build_bridge_table(
        [
            no_municipality_df,
            *[tables[name] for name in (*UNIT_FACTS, "status_bridge")],
        ],
        ["unitID"],
    )
    tables["unit_bridge"] = unit_coverage_df.join(
        tables["Units"].select("unitID", "moID"), "unitID", "left"
    )

    fact_days_df = DateRange().expand(compute_coverage(unit_coverage_df, []))
    tables["CALENDAR"] = materialize(
        _calendar_to_intervals(tables["CALENDAR"].join(fact_days_df, "date", "full"))
    )
    return dict(sorted(tables.items(), key=lambda item: item[0] in REPORT_FACTS))


def selection_states(
    spark: SparkSession,
    source: str,
    chosen: Mapping[str, Collection] = DEFAULT_FILTERS,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Return every value of every report field, labelled ``selected``, ``possible`` or ``excluded``."""
    return Selection(
        build_linked_tables(Register(spark, source, dates)),
        REPORT_LINKS,
        chosen,
        dates.history,
    ).states()


def selected_queue(
    spark: SparkSession,
    source: str,
    chosen: Mapping[str, Collection] = DEFAULT_FILTERS,
    dates: ReportDates = DEFAULT_DATES,
) -> DataFrame:
    """Return the daily queue rows that match the calendar, kindergarten and municipality filters.

    Filters are pushed down, so only the selected date range is computed and only the selected kindergartens are counted.
    """
    register = Register(spark, source, dates)
    calendar_df = dimensions.build_calendar(
        spark, dates.first_day, dates.load_date
    ).filter(dates.recent.holds(col("date")))
    calendar_filters = {
        field: values
        for field, values in chosen.items()
        if field in calendar_df.columns
    }
    calendar_df = Selection(
        {"calendar": calendar_df}, [], calendar_filters, dates.recent
    ).rows("calendar")
    selected_days = sorted(row.date for row in calendar_df.select("date").collect())
    days = (
        DateRange(selected_days[0], selected_days[-1]) if selected_days else dates.today
    )
    register = register.on(days)

    tables = {
        "municipalities": dimensions.municipality_dim(spark, source),
        "units": dimensions.select_unit_attributes(register.feed("kindergartens")),
        "waiting": register.waiting_by_status.withColumn("unitID", col("unit_id")),
    }
    links = [
        TableLink("waiting", "units", ("unitID",)),
        TableLink("units", "municipalities", ("moID",)),
    ]
    location_filters = {
        field: values
        for field, values in chosen.items()
        if field not in calendar_filters
    }
    filtered_register = register.using(
        waiting_by_status=Selection(tables, links, location_filters, days).rows(
            "waiting"
        )
    )
    return (
        replace(QUEUE_STATUS_DAILY, days=lambda _: days)
        .rows(filtered_register)
        .filter(col("date").isin(selected_days))
    )


def _build_bridge_table(fact_dfs: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Materialize, for each key, the intervals in which at least one fact has a row."""
    return materialize(
        compute_coverage(
            union_by_name(df.select(*keys, START, END) for df in fact_dfs), keys
        )
    )


def _calendar_to_intervals(calendar_df: DataFrame) -> DataFrame:
    return events_to_intervals(calendar_df.selectExpr("*", "date AS _day"), "_day")
