"""The edge where intervals with plain column names become the report's tables of days."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cubbyhouse.operators.days import END, START, DateRange, events_to_intervals
from cubbyhouse.operators.timelines import merge_adjacent_intervals
from cubbyhouse.operators.unfolding import expand_for_write
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import ReportDates
from cubbyhouse.sources.schemas import BIGINT, DATE, INT, TEXT, build_schema
from cubbyhouse.sources.scratch import materialize
from cubbyhouse.sources.tables import Marker, build_completeness_markers
from cubbyhouse.sources.warehouse import Warehouse

# The types of the plans' columns. All others are identifiers or counts, which are bigint.
COLUMN_TYPES = {
    "date": DATE,
    "birthdate": DATE,
    "create_date": DATE,
    "age": INT,
    "age_months": INT,
    "age_at_filing": INT,
    "pref_year": INT,
    "pref_month": INT,
    "priv_status": INT,
    "status": TEXT,
}
# The plans' columns that count children.
HEADCOUNTS = ("children", "attending", "applicants")


@dataclass(frozen=True)
class DailyTable:
    """A table with rows per day.

    Attributes:
        name: its name in the warehouse.
        plan: gives the intervals over which a row stays the same.
        days: picks the days that the table covers.
        columns: its columns in order, each with the plan's column that fills it. Plan columns
            that are left out are not summed away, so such a table can hold equal rows.
        spells: the stored spells that are its intervals, if it needs none of its own.
        eager_plan: gives the intervals of ``plan`` more cheaply, by running jobs at once. It is used to store them.
    """

    name: str
    plan: Callable[[Register], DataFrame]
    days: Callable[[ReportDates], DateRange]
    columns: Mapping[str, str]
    spells: str | None = None
    eager_plan: Callable[[Register], DataFrame] | None = None

    @property
    def intervals_name(self) -> str:
        """The warehouse table of the intervals from which the nightly load expands this one."""
        return self.spells or f"{self.name}_intervals"

    @property
    def headcount(self) -> str | None:
        """Its column that counts children, if it has one."""
        return next(
            (name for name, plain in self.columns.items() if plain in HEADCOUNTS), None
        )

    @property
    def schema(self) -> StructType:
        """The declared schema under which the stored table is read."""
        return build_schema(
            **{
                name: COLUMN_TYPES.get(plain, BIGINT)
                for name, plain in self.columns.items()
            }
        )

    def intervals(self, register: Register) -> DataFrame:
        """The table before it is expanded to days, under the plan's column names."""
        return self._intervals(register.on(self.days(register.dates)))

    def rows(self, register: Register) -> DataFrame:
        """The table, computed when it is read."""
        return self._named(self.days(register.dates).expand(self.intervals(register)))

    def named_intervals(self, register: Register) -> DataFrame:
        """The table under its own column names, with an interval of consecutive days in place of ``date``."""
        return self.as_named(self.intervals(register), self.days(register.dates))

    def as_named(self, intervals: DataFrame, days: DateRange, *kept: str) -> DataFrame:
        """The same from given intervals, for some days, and with some further columns ``kept``."""
        consecutive = (
            events_to_intervals(days.expand(intervals), "date")
            if days.monthly
            else days.clip(intervals)
        )
        named = [
            col(plain).alias(name)
            for name, plain in self.columns.items()
            if plain != "date"
        ]
        return consecutive.select(*named, *kept, START, END)

    def rows_to_store(
        self, register: Register, months: Collection[date] | None = None
    ) -> DataFrame:
        """The rows for the register's own days, or for some months of them, clustered by month.

        The intervals are worked out at once, since the rows that they make decide how they are shared among tasks.
        """
        intervals = materialize(
            register.days.clip(self._intervals(register, self.eager_plan))
        )
        return self._named(expand_for_write(intervals, register.days, months))

    def complete_days(self, dates: ReportDates) -> DateRange:
        """The days for which a load makes the table whole. Events dated after the load date may yet come."""
        days = self.days(dates)
        return replace(days, last=min(days.last, dates.load_date))

    def publish(
        self, register: Register, warehouse: Warehouse, **marks: Marker
    ) -> DataFrame:
        """Replace the stored table, noting its days and any other marks, and return it as read back."""
        rows = self.rows_to_store(register.on(self.days(register.dates)))
        warehouse.dated(self.name).replace(
            rows,
            **build_completeness_markers(self.complete_days(register.dates)),
            **marks,
        )
        return self.read(warehouse, register.dates)

    def publish_runs(
        self, register: Register, warehouse: Warehouse, keys: Sequence[str]
    ) -> DataFrame:
        """Replace the stored table, a timeline per ``keys``, and return its longest runs of equal days as intervals.

        The runs are worked out and kept once, and the stored days are unfolded from them.
        """
        days = self.days(register.dates)
        marks = build_completeness_markers(self.complete_days(register.dates))
        runs = materialize(
            merge_adjacent_intervals(days.clip(self.intervals(register)), keys)
        )
        warehouse.dated(self.name).replace(
            self._named(expand_for_write(runs, days)), **marks
        )
        return runs

    def read(self, warehouse: Warehouse, dates: ReportDates) -> DataFrame:
        """The stored table. Raises ``TableBehind`` if it lacks days, and ``SchemaError`` if it lacks columns."""
        stored = warehouse.dated(self.name)
        stored.require_days(self.complete_days(dates))
        return stored.read_days(self.days(dates), self.schema)

    def summed_from(
        self,
        finer: DailyTable,
        rows: DataFrame,
        sums: Collection[str],
        dates: ReportDates,
    ) -> DataFrame:
        """This table from the ``rows`` of a finer one. Without ``sums`` it only picks days and columns."""
        plain = rows.toDF(*finer.columns.values()).filter(
            self.days(dates).holds(col("date"))
        )
        if sums:
            keys = [column for column in self.columns.values() if column not in sums]
            plain = plain.groupBy(*keys).agg(
                *[F.sum(column).alias(column) for column in sums]
            )
        return self._named(plain)

    def _intervals(
        self, register: Register, plan: Callable[[Register], DataFrame] | None = None
    ) -> DataFrame:
        kept = [plain for plain in self.columns.values() if plain != "date"]
        return (plan or self.plan)(register).select(*kept, START, END)

    def _named(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(plain).alias(name) for name, plain in self.columns.items()]
        )
