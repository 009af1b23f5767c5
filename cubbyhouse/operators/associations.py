"""Propagate a selection across tables linked by join keys, like cross-filtering in an interactive report.

The links must form a tree. Filters propagate along them as sets of keys, so tables of different
grain filter each other without a row-level join. A link between two interval tables also
matches on time: each key is then propagated with the intervals in which it is allowed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from cubbyhouse.operators.days import END, START, DateRange, attribute_columns
from cubbyhouse.operators.relational import join_null_safe, union_by_name
from cubbyhouse.operators.temporal_joins import overlap_join
from cubbyhouse.operators.totals import compute_coverage
from cubbyhouse.session import run_concurrently
from cubbyhouse.sources.scratch import materialize

# Spark's limit on the number of columns in the grouping sets of one aggregation.
FIELDS_PER_PASS = 64


@dataclass(frozen=True)
class TableLink:
    """A relationship between two tables whose rows match on null-safe equality of ``keys``."""

    one: str
    other: str
    keys: tuple[str, ...] = ()


class Selection:
    """Per-field ``filters`` applied to ``tables``. Null values are never selected.

    A filter propagates from its *anchor*, the first table that has the field, so list dimension and
    bridge tables before fact tables. Other tables with the field apply the filter without propagating it,
    so a kindergarten is not excluded on days for which one of its fact tables has no row.

    ``days`` is the date range covering most intervals and only affects performance.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        links: Sequence[TableLink],
        filters: Mapping[str, Collection],
        days: DateRange,
    ):
        unknown_fields = set(filters) - {
            field for df in tables.values() for field in df.columns
        }
        if unknown_fields:
            raise ValueError(f"no table has the fields {sorted(unknown_fields)}")
        self._tables = tables
        self._chosen = filters
        self._days = days
        self._neighbours: dict[str, dict[str, tuple[str, ...]]] = {
            name: {} for name in tables
        }
        for link in links:
            if link.other in self._branch(link.one):
                raise ValueError(f"linking {link.one} and {link.other} closes a loop")
            self._neighbours[link.one][link.other] = self._neighbours[link.other][
                link.one
            ] = link.keys
        self._anchors = {
            field: next(name for name in tables if field in tables[name].columns)
            for field in filters
        }
        self._sent: dict[tuple, tuple[DataFrame, Column]] = {}
        self._sending: dict[tuple, Lock] = {}

    def rows(self, table_name: str) -> DataFrame:
        """Return the rows of a table that match the selection, with intervals clipped to the matching days."""
        return self._fitting(table_name, self._senders(table_name))

    def states(self) -> DataFrame:
        """Return one row per ``field`` and non-null ``value`` (cast to string), with its ``state``.

        The state is ``selected`` if the value is in the field's filter, ``possible`` if it occurs in a row
        that matches the selection, and ``excluded`` otherwise.
        """
        values_df = union_by_name(
            run_concurrently(
                {name: partial(self._values, name) for name in self._tables}
            ).values()
        )
        state = (
            when(F.max("selected"), "selected")
            .when(F.max("_fits"), "possible")
            .otherwise("excluded")
        )
        return values_df.groupBy("field", "value").agg(state.alias("state"))

    def _branch(self, table_name: str, parent: str | None = None) -> set[str]:
        """Return the tables reachable from ``table_name`` without passing through ``parent``."""
        subtrees = (
            self._branch(neighbour, table_name)
            for neighbour in self._neighbours[table_name]
            if neighbour != parent
        )
        return {table_name}.union(*subtrees)

    def _senders(self, table_name: str, parent: str | None = None) -> tuple[str, ...]:
        """Return the neighbours that filter a table, i.e. those whose subtree contains a filter's anchor.

        A filter on a link's own join key is not propagated, since the table applies it directly.
        """
        return tuple(
            neighbour
            for neighbour, join_keys in self._neighbours[table_name].items()
            if neighbour != parent
            and any(
                anchor in self._branch(neighbour, table_name)
                for field, anchor in self._anchors.items()
                if field not in join_keys
            )
        )

    def _over_time(self, left_table: str, right_table: str) -> bool:
        return (
            START in self._tables[left_table].columns
            and START in self._tables[right_table].columns
        )

    def _is_chosen(self, field: str) -> Column:
        return (
            _quoted_col(field).isin(list(self._chosen[field]))
            if field in self._chosen
            else lit(False)
        )

    def _fitting(self, table_name: str, source_tables: Sequence[str]) -> DataFrame:
        df = self._tables[table_name]
        for field in self._chosen:
            if field in df.columns:
                df = df.filter(self._is_chosen(field))
        for source in source_tables:
            (allowed_df, date_filter), join_keys = (
                self._allowed_keys(source, table_name),
                self._neighbours[table_name][source],
            )
            if self._over_time(source, table_name):
                df = overlap_join(
                    df.filter(date_filter), allowed_df, join_keys, self._days
                )
            else:
                df = join_null_safe(df, allowed_df, join_keys, "left_semi")
        return df

    def _allowed_keys(self, source: str, target: str) -> tuple[DataFrame, Column]:
        """Return the join keys of the source table's matching rows and a date predicate to prune rows before the join.

        Results are cached because a hub table propagates the same keys to many tables.
        """
        join_keys = self._neighbours[source][target]
        upstream_tables = self._senders(source, target)
        is_temporal = self._over_time(source, target)
        cache_key = (source, join_keys, upstream_tables, is_temporal)
        with self._sending.setdefault(cache_key, Lock()):
            if cache_key not in self._sent:
                matching_df = self._fitting(source, upstream_tables)
                allowed_df = materialize(
                    compute_coverage(matching_df, join_keys)
                    if is_temporal
                    else matching_df.select(*join_keys).distinct()
                )
                self._sent[cache_key] = allowed_df, (
                    _overlaps_date_range(allowed_df) if is_temporal else lit(True)
                )
        return self._sent[cache_key]

    def _values(self, table_name: str) -> DataFrame:
        """Return the distinct values of each field in a table, with ``_fits`` true for those in a matching row."""
        df = self._tables[table_name]
        fields = attribute_columns(self._tables[table_name])
        flagged_df = df.withColumn("_fits", lit(False)).union(
            self.rows(table_name).withColumn("_fits", lit(True))
        )
        field_batches = (
            fields[i : i + FIELDS_PER_PASS]
            for i in range(0, len(fields), FIELDS_PER_PASS)
        )
        return materialize(
            union_by_name(self._as_text(flagged_df, batch) for batch in field_batches)
        )

    def _as_text(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Unpivot distinct field values to strings. Grouping on the original types first casts each value only once."""
        columns = [_quoted_col(field) for field in fields]
        distinct_df = df.groupingSets([[column] for column in columns], *columns).agg(
            F.max("_fits").alias("_fits")
        )
        field_structs = [
            struct(
                lit(field).alias("field"),
                _quoted_col(field).cast("string").alias("value"),
                self._is_chosen(field).alias("selected"),
            )
            for field in fields
        ]
        return distinct_df.select(inline(array(*field_structs)), "_fits").filter(
            "value IS NOT NULL"
        )


def _overlaps_date_range(intervals_df: DataFrame) -> Column:
    """Return a predicate that tests whether an interval overlaps the overall date range of ``intervals_df``."""
    bounds = intervals_df.select(unix_date(F.min(START)), unix_date(F.max(END))).first()
    min_start, max_end = (date_from_unix_date(lit(epoch_day)) for epoch_day in bounds)
    return (col(START) < max_end) & (col(END) > min_start)


def _quoted_col(name: str) -> Column:
    return col(f"`{name}`")
