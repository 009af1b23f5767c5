"""Define the feed and spell tables stored in the warehouse, and build registers backed by them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from cubbyhouse.operators.days import START
from cubbyhouse.plans.daily_table import DailyTable
from cubbyhouse.plans.register import Register
from cubbyhouse.session import run_concurrently
from cubbyhouse.settings import ReportDates
from cubbyhouse.sources.tables import build_completeness_markers
from cubbyhouse.sources.warehouse import Warehouse

# Key columns of the cleaned feeds. Each feed is named after the register table that it overrides.
FEED_KEYS = {
    "placements": ("placement_id",),
    "wishes": ("application_id", "unit_id"),
    "statuses": ("application_id", "seq"),
    "privileges": ("application_id", "privilege_id"),
    "applications": ("application_id",),
    "children": ("child_id",),
    "groups": ("group_id", START),
    "move_requests": ("child_id", "movement_id"),
}
# Key columns of the dimension feeds, which are stored without transformation.
DIMENSION_KEYS = {
    "kindergartens": ("unit_id",),
    "municipalities": ("mo_id",),
    "dictionary_entries": ("entry_id",),
    "load_tasks": ("task_id",),
}
# Register spell attributes mapped to warehouse table names. The change spells are derived from the base spells.
BASE_SPELLS = {"attending": "attending_spells", "waiting_by_status": "waiting_spells"}
CHANGE_SPELLS = {
    "unit_changes": "unit_change_spells",
    "group_changes": "group_change_spells",
}
SPELL_TABLES = BASE_SPELLS | CHANGE_SPELLS


def build_register_from_tables(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, dates: ReportDates
) -> Register:
    """Build a register from stored feeds and spells, keyed by warehouse table name. It reads no source extracts."""
    spell_names_by_table = {
        table_name: spell_name for spell_name, table_name in SPELL_TABLES.items()
    }
    dimensions = {name: df for name, df in tables.items() if name in DIMENSION_KEYS}
    overrides = {
        spell_names_by_table.get(name, name): df
        for name, df in tables.items()
        if name not in DIMENSION_KEYS
    }
    if "wishes" in tables:
        overrides["distinct_wishes"] = tables["wishes"]
    return Register(warehouse.spark, warehouse.path, dates, dimensions).using(
        **overrides
    )


def materialize_spells(
    register: Register,
    warehouse: Warehouse,
    spell_names: Collection[str] = tuple(SPELL_TABLES),
) -> Register:
    """Write the requested spells to the warehouse and return a register that reads them back."""
    register = register.sharing_claims()
    for stage in (BASE_SPELLS, CHANGE_SPELLS):
        writes = {
            spell_name: partial(
                warehouse.store,
                table_name,
                getattr(register, spell_name),
                **build_completeness_markers(register.days),
            )
            for spell_name, table_name in stage.items()
            if spell_name in spell_names
        }
        register = register.using(**run_concurrently(writes))
    return register


def load_stored_spells(
    register: Register, warehouse: Warehouse, spell_names: Collection[str]
) -> Register:
    """Return a register backed by stored spells. Raises ``StaleTableError`` if they do not cover its date range."""
    tables = {
        spell_name: warehouse.table(SPELL_TABLES[spell_name])
        for spell_name in spell_names
    }
    for table in tables.values():
        table.require_days(register.days)
    return register.using(
        **{spell_name: table.read() for spell_name, table in tables.items()}
    )


def publish_tables(
    register: Register, warehouse: Warehouse, tables: Iterable[DailyTable]
) -> dict[str, DataFrame]:
    """Overwrite the tables concurrently and return their stored contents, keyed by table name."""
    return run_concurrently(
        {table.name: partial(table.publish, register, warehouse) for table in tables}
    )
