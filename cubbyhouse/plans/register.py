"""The enrolment register: the single entry point through which jobs access feeds and derived tables."""

from __future__ import annotations

import copy
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubbyhouse.operators.ageing import AgeBands, split_by_age
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import with_membership_flag
from cubbyhouse.plans import applications, lists, placements
from cubbyhouse.session import run_concurrently
from cubbyhouse.settings import DEFAULT_DATES, ReportDates
from cubbyhouse.sources.feeds import read_feed
from cubbyhouse.sources.scratch import materialize

# Upstream dependencies of each derived table. Entries must stay in topological order.
FEED_DEPENDENCIES = {
    "distinct_wishes": {"wishes"},
    "placed": {"placements"},
    "open_by_status": {"applications", "statuses", "wishes"},
    "open_applications": {"open_by_status"},
    "attending": {"placed", "groups"},
    "waiting_by_status": {"open_by_status", "placed"},
    "waiting": {"open_applications", "waiting_by_status"},
    "unit_changes": {"open_applications", "attending"},
    "group_changes": {"move_requests", "attending", "groups"},
}
# Splitting spells by status does not change the counts, so each key table can be reused as its value table.
STATUS_ROLLUPS = {"open_by_status": "open_applications", "waiting_by_status": "waiting"}


class Register:
    """Provides the cleaned feeds from the ``source`` directory and the tables derived from them.

    Every table is a lazy DataFrame whose plan is built on first access. Spells (date intervals) are
    computed only for ``days``, which is the full history unless restricted with ``on``. DataFrames
    passed in ``feeds`` override the corresponding feeds in ``source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        dates: ReportDates = DEFAULT_DATES,
        feeds: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = source
        self.dates = dates
        self.days = dates.history
        self._feeds = dict(feeds or {})

    def on(self, days: DateRange) -> Register:
        """Return a copy restricted to the given date range, keeping any tables already cached."""
        if self.days != self.dates.history and not self.days.includes(days):
            raise ValueError(
                f"a register that was narrowed to {self.days} cannot answer for {days}"
            )
        clone = copy.copy(self)
        clone.days = days
        return clone

    def using(self, **tables: DataFrame) -> Register:
        """Return a copy with the given tables overridden and their downstream tables invalidated."""
        clone, changed = copy.copy(self), set(tables)
        for name, dependencies in FEED_DEPENDENCIES.items():
            if dependencies & changed:
                changed.add(name)
                vars(clone).pop(name, None)
        return clone._holding(tables)

    def sharing(self, *names: str) -> Register:
        """Return a copy with the named tables materialized, for jobs that use them repeatedly."""
        tables = run_concurrently(
            {name: partial(materialize, getattr(self, name)) for name in names}
        )
        return copy.copy(self)._holding(tables)

    def sharing_claims(self, by_status: bool = True) -> Register:
        """Return a copy with ``placed`` and the open applications materialized, and waiting spells built on them."""
        open_table, waiting_table = (
            ("open_by_status", "waiting_by_status")
            if by_status
            else ("open_applications", "waiting")
        )
        shared = self.sharing("placed", open_table)
        if waiting_table not in vars(shared):
            vars(shared)[waiting_table] = lists.waiting_spells(
                getattr(shared, open_table), shared.placed, self.days, stored=True
            )
        return shared

    def feed(self, name: str) -> DataFrame:
        """Return a raw feed, validated against its declared schema."""
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.source, name)
        return self._feeds[name]

    def dictionary(self, kind: str) -> DataFrame:
        """Return the ids and names of the dictionary entries of the given kind."""
        return (
            self.feed("dictionary_entries")
            .filter(col("kind") == kind)
            .select("entry_id", "name")
        )

    @cached_property
    def placements(self) -> DataFrame:
        """The latest version of each placement."""
        return placements.current_placements(self.feed("placements"))

    @cached_property
    def groups(self) -> DataFrame:
        """The version history of each group."""
        return placements.build_group_timelines(self.feed("group_history"))

    @cached_property
    def move_requests(self) -> DataFrame:
        """Requests to change group, as intervals."""
        return placements.move_requests(self.feed("movements"))

    @cached_property
    def applications(self) -> DataFrame:
        """Cleaned application headers."""
        return applications.clean_application_headers(self.feed("applications"))

    @cached_property
    def statuses(self) -> DataFrame:
        """The application status log. May contain duplicates, as may ``wishes`` and ``privileges``."""
        return self.feed("application_statuses")

    @cached_property
    def wishes(self) -> DataFrame:
        """The kindergartens requested in each application."""
        return self.feed("application_wishes")

    @cached_property
    def distinct_wishes(self) -> DataFrame:
        """Wishes deduplicated by application and kindergarten, as stored in the warehouse."""
        return applications.distinct_wishes(self.wishes)

    @cached_property
    def privileges(self) -> DataFrame:
        """The privileges claimed in each application."""
        return self.feed("application_privileges")

    @cached_property
    def children(self) -> DataFrame:
        """The raw ``children`` feed."""
        return self.feed("children")

    @cached_property
    def age_bands(self) -> AgeBands:
        """Age bands built from the dictionary's age categories."""
        categories_df = self.feed("dictionary_entries").filter("kind = 'age_category'")
        return AgeBands.from_ranges(
            categories_df.selectExpr("entry_id AS band", "from_month", "to_month")
        )

    @cached_property
    def placed(self) -> DataFrame:
        """Each child's placement intervals, clipped to ``days``."""
        return self.days.clip(
            placements.build_placement_timelines(self.placements).drop("cut_short")
        )

    @cached_property
    def open_applications(self) -> DataFrame:
        """The periods in which each application is open, with its child, preferred start and first choice."""
        return self._described(
            applications.build_open_periods(self.statuses, self.days)
        )

    @cached_property
    def open_by_status(self) -> DataFrame:
        """The ``open_applications`` periods, split at each change of the application's ``status``."""
        return self._described(
            applications.build_open_periods(self.statuses, self.days, by_status=True)
        )

    @cached_property
    def attending(self) -> DataFrame:
        """Spells during which a child has a place."""
        return lists.attending_spells(self.placed, self.groups, self.days)

    @cached_property
    def waiting(self) -> DataFrame:
        """Spells during which a child is waiting for a place."""
        return lists.waiting_spells(self.open_applications, self.placed, self.days)

    @cached_property
    def waiting_by_status(self) -> DataFrame:
        """The ``waiting`` spells, split at each change of the application's ``status``."""
        return lists.waiting_spells(self.open_by_status, self.placed, self.days)

    @cached_property
    def unit_changes(self) -> DataFrame:
        """Spells during which a child is requesting a transfer to another kindergarten."""
        return lists.unit_change_spells(
            self.open_applications, self.attending, self.days
        )

    @cached_property
    def group_changes(self) -> DataFrame:
        """Spells during which a child is requesting a transfer to another group."""
        return lists.group_change_spells(
            self.move_requests, self.attending, self.groups, self.days
        )

    def with_first_choice(self, df: DataFrame) -> DataFrame:
        """Add the application's first choice as ``unit_id``, null if it lists no kindergarten."""
        return df.join(
            applications.get_first_choices(self.wishes), "application_id", "left"
        )

    def with_privilege(self, df: DataFrame) -> DataFrame:
        """Add ``priv_status``: 1 if the application claims any privilege, else 0."""
        return with_membership_flag(
            df, self.privileges, "application_id", "priv_status"
        )

    def with_municipality(self, df: DataFrame) -> DataFrame:
        """Add the ``mo_id`` of ``unit_id``, null if the kindergarten is unknown or has no municipality."""
        return df.join(
            self.feed("kindergartens").select("unit_id", "mo_id"), "unit_id", "left"
        )

    def with_birthdate(self, df: DataFrame) -> DataFrame:
        """Add the child's ``birthdate``, null if the child is unknown."""
        return df.join(
            self.children.select("child_id", "birthdate"), "child_id", "left"
        )

    def attending_with_birthdate(self) -> DataFrame:
        """Return ``attending`` with the child's ``birthdate``, reusing the cached spells if available.

        Otherwise join it to ``placed`` while that is still partitioned by child, to avoid a shuffle from group to child.
        """
        if "attending" in vars(self):
            return self.with_birthdate(self.attending)
        return self.using(placed=self.with_birthdate(self.placed)).attending

    def with_age(self, spells_df: DataFrame) -> DataFrame:
        """Split spells at birthdays and add ``age`` in years."""
        return split_by_age(self.with_birthdate(self.days.clip(spells_df)))

    def with_age_band(self, spells_df: DataFrame) -> DataFrame:
        """Split spells at age category boundaries and add ``age_band``."""
        return self.age_bands.split(self.with_birthdate(self.days.clip(spells_df)))

    def _holding(self, tables: Mapping[str, DataFrame]) -> Register:
        rollups = {
            rollup: tables[detail].drop("status")
            for detail, rollup in STATUS_ROLLUPS.items()
            if detail in tables
        }
        vars(self).update(rollups, **tables)
        return self

    def _described(self, periods_df: DataFrame) -> DataFrame:
        headers_df = self.applications.select(
            "application_id", "child_id", "created_at", "pref_date"
        )
        return self.with_first_choice(periods_df.join(headers_df, "application_id"))
