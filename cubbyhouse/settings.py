"""Date configuration for the report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from cubbyhouse.operators.days import DateRange


@dataclass(frozen=True)
class ReportDates:
    """Date parameters for all jobs. Jobs never use the system clock to decide what to compute.

    Attributes:
        load_date: the last day reported, normally the date of the latest extract.
        first_day: the first day of the calendar and of the full-history tables.
        cutoff: the first day of the tables that cover only recent history.
        pinned_day: the fixed baseline date for queue comparisons.
    """

    load_date: date = date(2021, 8, 1)
    first_day: date = date(2015, 1, 1)
    cutoff: date = date(2019, 12, 31)
    pinned_day: date = date(2020, 7, 1)

    @property
    def history(self) -> DateRange:
        """The date range from the first day through the load date."""
        return DateRange(self.first_day, self.load_date)

    @property
    def recent(self) -> DateRange:
        """The part of the history on or after the cutoff."""
        return DateRange(max(self.cutoff, self.first_day), self.load_date)

    @property
    def pinned(self) -> DateRange:
        """A single-day range for the baseline date, or an empty range if it is outside the history."""
        return DateRange(
            max(self.pinned_day, self.first_day), min(self.pinned_day, self.load_date)
        )

    @property
    def today(self) -> DateRange:
        """A single-day range for the load date."""
        return DateRange(self.load_date, self.load_date)


DEFAULT_DATES = ReportDates()
