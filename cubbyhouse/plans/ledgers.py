"""Additive aggregation plans. Sums are linear, so results can be maintained incrementally by applying deltas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cubbyhouse.operators.days import END, START, DateRange
from cubbyhouse.operators.relational import coalesce_zero, union_by_name
from cubbyhouse.operators.totals import aggregate_intervals
from cubbyhouse.plans.register import Register

Plan = Callable[[Register], DataFrame]


@dataclass(frozen=True)
class IntervalAggregate:
    """A plan that returns a timeline per ``keys`` with the ``sums`` and ``count`` of the active ``entries``.

    Its *balances* extend that timeline with the state needed to retract an entry: the entry count
    and the non-null count of each summed column. A row is removed when its last entry is retracted,
    and a sum becomes null when its last non-null value is retracted.
    """

    entries: Plan
    keys: Sequence[str]
    sums: Sequence[str] = ()
    count: str | None = None

    def __call__(self, register: Register) -> DataFrame:
        return aggregate_intervals(
            self.entries(register), self.keys, register.days, self.sums, self.count
        )

    def balances(self, register: Register) -> DataFrame:
        """Return the balances of all entries in the register, range-partitioned by key."""
        return self.added_up([self._booked(register, 1)], register.days, clustered=True)

    def change(self, before: Register, after: Register) -> DataFrame:
        """Return the delta between the balances of ``before`` and ``after`` as signed intervals."""
        return self.added_up(
            [self._booked(before, -1), self._booked(after, 1)], after.days
        )

    def added_up(
        self, dfs: Iterable[DataFrame], days: DateRange, clustered: bool = False
    ) -> DataFrame:
        """Sum balances and deltas, dropping the intervals in which all measures net to zero."""
        measures = [self._counter, *self.sums, *[f"known_{name}" for name in self.sums]]
        unioned = union_by_name(dfs).withColumns(
            {name: coalesce_zero(name) for name in measures}
        )
        totals = aggregate_intervals(
            unioned, self.keys, days, measures, clustered=clustered
        )
        nonzero_totals = totals.filter(" OR ".join(f"{name} != 0" for name in measures))
        return nonzero_totals.withColumns(
            {
                name: expr(f"IF(known_{name} = 0 AND {name} = 0, NULL, {name})")
                for name in self.sums
            }
        )

    @property
    def _counter(self) -> str:
        return self.count or "entries"

    def _booked(self, register: Register, sign: int) -> DataFrame:
        return self.entries(register).selectExpr(
            *self.keys,
            START,
            END,
            f"{sign} AS {self._counter}",
            *[f"{sign} * {name} AS {name}" for name in self.sums],
            *[f"IF({name} IS NULL, 0, {sign}) AS known_{name}" for name in self.sums],
        )


class EventAggregate(IntervalAggregate):
    """An aggregate that counts single-day entries, so it needs no running sum."""

    def __call__(self, register: Register) -> DataFrame:
        return (
            self.entries(register)
            .groupBy(*self.keys, START, END)
            .agg(F.count("*").alias(self.count))
        )


def count_children_by(*keys: str) -> Callable[[Plan], IntervalAggregate]:
    """Return a decorator that turns a plan of children's spells into an aggregate counting them by ``keys``."""
    return lambda plan: IntervalAggregate(plan, keys, count="children")
