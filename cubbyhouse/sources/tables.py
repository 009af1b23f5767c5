"""Versioned Parquet tables with atomic commits.

Plain Parquet has no merge, and overwriting a folder while reading from it loses data if the job fails.
Every write therefore goes to a new folder and then adds a small commit file that lists the table's
current folders. Readers see either the old or the new snapshot, never a mix, and a failed job leaves
only orphan files. This module never deletes data. Each table supports a single writer at a time.

Keyed tables are merge-on-read: each change adds a layer. Layers are clustered by key and written with
small pages, so lookups can use Parquet statistics to skip files and pages that cannot contain their keys.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import IntegralType, StructType

from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.key_ranges import build_range_filter
from cubbyhouse.operators.relational import (
    SIGN_COLUMN,
    compute_changes,
    join_null_safe,
    get_latest_per_key,
    union_by_name,
)
from cubbyhouse.session import MAX_FILE_WRITERS_SETTING, recommended
from cubbyhouse.sources.files import Folder
from cubbyhouse.sources.schemas import DATE, INT, validate_schema
from cubbyhouse.sources.scratch import FILE_OPTIONS, materialize

Marker = str | int | None

# The newest layers are compacted once a table has more than this many.
MAX_LAYERS = 12
# A layer is compacted with the newer layers once it is at most this many times their combined size.
LAYER_GROWTH_FACTOR = 4
# Rows per Parquet page. A lookup reads at least one page per layer and key range.
PAGE_ROWS = 1024
# Lookups use one key range per BYTES_PER_RANGE of table size, up to MAX_RANGES. More is not worth the planning cost.
BYTES_PER_RANGE, MAX_RANGES = 1 << 15, 1024
# Daily rows have runs of repeated values. Zstandard compresses these at any table size; dictionary encoding overflows.
# Size statistics add overhead for every value written, and Spark does not read them.
DAILY_FILE_OPTIONS = {
    **FILE_OPTIONS,
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}


class StaleTableError(LookupError):
    """Raised when a stored table does not cover the requested date range."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Version 0 is the table before its first write.

    Attributes:
        parts: data folders, relative to the table's path.
        marks: progress markers, such as the last complete day, committed atomically with the data.
        keys: key columns. If set, the parts are layers, and later rows supersede earlier rows with the same key.
        same_rows: whether the data is unchanged from the previous version.
        signed: whether the last part is the exact changeset from the previous version, as signed rows.
    """

    version: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict | None = None
    marks: dict[str, Marker] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    same_rows: bool = False
    signed: bool = False


def build_completeness_markers(days: DateRange) -> dict[str, Marker]:
    """Build the markers that record a table as complete for ``days``."""
    return {
        "first_complete_day": days.first.isoformat(),
        "last_complete_day": days.last.isoformat(),
    }


class VersionedTable:
    """A versioned table at ``path``. Write methods commit their extra keyword arguments as markers.

    If ``version`` is given, the table is pinned to that version and ignores later commits.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path
        self._version = version
        self._commits = Folder(spark, f"{path}/_commits")

    def at(self, version: int) -> VersionedTable:
        """Return this table pinned to ``version``."""
        return type(self)(self.spark, self.path, version)

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, or the current commit by default."""
        if version is None:
            version = self._latest_version() if self._version is None else self._version
        return (
            Commit(**json.loads(self._commits.read_text(_commit_file_name(version))))
            if version
            else Commit()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version != 0 and self._commits.has(_commit_file_name(1))

    def complete_days(self) -> DateRange | None:
        """Return the date range recorded with ``build_completeness_markers``, or None if there is none."""
        marks = self.commit().marks
        if "last_complete_day" not in marks:
            return None
        return DateRange(
            date.fromisoformat(marks["first_complete_day"]),
            date.fromisoformat(marks["last_complete_day"]),
        )

    def require_days(self, days: DateRange) -> None:
        """Raise ``StaleTableError`` unless the table is complete for ``days``."""
        loaded = self.complete_days()
        if loaded is None:
            raise StaleTableError(f"{self.path} has not been loaded")
        if not loaded.includes(days):
            raise StaleTableError(
                f"{self.path} holds {loaded.first} to {loaded.last}, not {days.first} to {days.last}"
            )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. If ``schema`` is given, a missing or mistyped column is an error."""
        return self.read_version(None, schema)

    def read_version(
        self, version: int | None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the table as of ``version``."""
        commit = self.commit(version)
        return self._layered(commit.parts, commit.keys, schema)

    def read_parts(
        self, parts: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts of the current or an earlier commit, including superseded rows."""
        stored_schema = self._schema()
        if schema:
            validate_schema(self.path, stored_schema, schema)
        return self._scan(parts, schema or stored_schema)

    def look_up(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows that match a row of ``lookup_df``. Layers are filtered before they are merged.

        If ``lookup_df`` includes the table's first key column, only pages near its values are read. It may
        include non-key columns unless the table receives upserts, which do not record the rows they supersede.
        """
        commit = self.commit(version)
        needs_merge = commit.keys and len(commit.parts) > 1
        df = (
            self._numbered(commit.parts)
            if needs_merge
            else self.read_parts(commit.parts)
        )
        for key in set(commit.keys[:1]) & set(lookup_df.columns):
            num_ranges = (
                sum(
                    Folder(self.spark, f"{self.path}/{part}").size()
                    for part in commit.parts
                )
                // BYTES_PER_RANGE
            )
            if num_ranges > 1 and isinstance(df.schema[key].dataType, IntegralType):
                df = df.filter(
                    build_range_filter(lookup_df, key, min(num_ranges, MAX_RANGES))
                )
        matched_df = join_null_safe(
            df, lookup_df.distinct(), lookup_df.columns, "left_semi"
        )
        return (
            _drop_tombstones(_get_latest_per_key(matched_df, commit.keys))
            if needs_merge
            else matched_df
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return signed rows that sum to the change since ``version``, reusing ``apply`` changesets if possible."""
        current_version = self.commit().version
        commits = [
            commit
            for commit in map(self.commit, range(version + 1, current_version + 1))
            if not commit.same_rows
        ]
        if all(commit.signed for commit in commits):
            return self._scan(
                [commit.parts[-1] for commit in commits],
                self._schema().add(SIGN_COLUMN, INT),
            )
        return compute_changes(
            self.read_version(version), self.read_version(current_version)
        )

    def replace(self, df: DataFrame, **marks: Marker) -> None:
        """Overwrite the table with ``df``, discarding existing markers."""
        self._add(Commit(self.commit().version), df, marks)

    def append(self, df: DataFrame, **marks: Marker) -> None:
        """Append ``df`` to the table."""
        self._add(self.commit(), df, marks)

    def upsert(self, df: DataFrame, keys: Sequence[str], **marks: Marker) -> None:
        """Upsert ``df``, which must have one row per key. Key matching is null-safe.

        Only ``df`` is written, as a new layer. Layers of similar size are compacted periodically,
        so each row is rewritten a logarithmic number of times.
        """
        self._add_layer(df, keys, marks)

    def apply(
        self, changes_df: DataFrame, keys: Sequence[str], **marks: Marker
    ) -> None:
        """Apply signed inserts and deletes; an update is one of each.

        An empty changeset writes no data to an existing table.
        """
        changes_df = materialize(changes_df)
        if self.exists() and changes_df.isEmpty():
            self.mark(**marks)
        else:
            self.add_changes(changes_df, keys, **marks)

    def add_changes(
        self, changes_df: DataFrame, keys: Sequence[str], **marks: Marker
    ) -> None:
        """Like ``apply``, but without materializing. Use for non-empty changesets that are cheap to read twice."""
        self._add_layer(changes_df, keys, marks, signed=True)

    def sync(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope_df: DataFrame | None = None,
        clustered: bool = False,
        **marks: Marker,
    ) -> None:
        """Replace the table, or just the rows matching ``scope_df``, with ``df``, writing only the differences.

        Set ``clustered`` if ``df`` is already range-partitioned by key, to skip the shuffle on the initial load.
        """
        if self.commit().keys != list(keys) and scope_df is None:
            self._add(
                Commit(self.commit().version, keys=list(keys)), df, marks, clustered
            )
        else:
            self.apply(
                compute_changes(
                    self.read() if scope_df is None else self.look_up(scope_df), df
                ),
                keys,
                **marks,
            )

    def compact(self, num_layers: int | None = None) -> None:
        """Compact the newest ``num_layers`` layers, or all, into one. Tombstones are kept while older layers remain."""
        base = self.commit()
        older_parts = base.parts[:-num_layers] if num_layers else []
        newer_df = self._numbered(base.parts[len(older_parts) :])
        tombstones_df = newer_df.filter(col(SIGN_COLUMN) < 0).drop("_layer").distinct()
        df = (
            union_by_name(
                [
                    _drop_tombstones(_get_latest_per_key(newer_df, base.keys)),
                    tombstones_df,
                ]
            )
            if older_parts
            else self.read()
        )
        self._add(replace(base, parts=older_parts), df, {}, same_rows=True)

    def mark(self, **marks: Marker) -> None:
        """Commit updated markers without changing the data."""
        base = self.commit()
        if base.marks | marks != base.marks:
            self._record(
                Commit(
                    base.version + 1,
                    base.parts,
                    base.schema,
                    base.marks | marks,
                    base.keys,
                    True,
                )
            )

    def unused_folders(self, retained_versions: Collection[int] = ()) -> list[str]:
        """List data folders unreferenced by any version from the oldest of ``retained_versions`` to the current one."""
        current_version = self.commit().version
        versions = range(
            min([current_version, *retained_versions]), current_version + 1
        )
        referenced = {
            part.partition("/")[0]
            for version in versions
            for part in self.commit(version).parts
        }
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]

    def _layered(
        self,
        parts: Sequence[str],
        keys: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Merge layers, dropping superseded rows. The base layer, by far the largest, only needs an anti join."""
        if not keys or len(parts) < 2:
            return self.read_parts(parts, schema)
        changed_keys_df = self.read_parts(parts[1:]).select(*keys)
        base_df = join_null_safe(
            self.read_parts(parts[:1], schema), changed_keys_df, keys, "left_anti"
        )
        newer_df = (
            _get_latest_per_key(self._numbered(parts[1:]), keys)
            if len(parts) > 2
            else self._numbered(parts[1:])
        )
        return base_df.unionByName(_drop_tombstones(newer_df).select(*base_df.columns))

    def _numbered(self, layers: Sequence[str]) -> DataFrame:
        """Read signed rows with a ``_layer`` sequence number, ordered by version and then deletes before inserts."""
        df = self._scan(layers, self._schema().add(SIGN_COLUMN, INT))
        version_sql = "bigint(substr(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1), 2))"
        sign_sql = f"coalesce({SIGN_COLUMN}, 1)"
        return df.selectExpr(
            f"* EXCEPT ({SIGN_COLUMN})",
            f"{sign_sql} AS {SIGN_COLUMN}",
            f"4 * {version_sql} + {sign_sql} AS _layer",
        )

    def _scan(
        self, parts: Collection[str], schema: StructType, **options: str | bool
    ) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*[f"{self.path}/{part}" for part in parts])
        )

    def _schema(self) -> StructType:
        commit = self.commit()
        if not commit.version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return StructType.fromJson(commit.schema)

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing a stream's many commits."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _add_layer(
        self,
        df: DataFrame,
        keys: Sequence[str],
        marks: dict[str, Marker],
        signed: bool = False,
    ) -> None:
        self._add(replace(self.commit(), keys=list(keys)), df, marks, signed=signed)
        layers = self.commit().parts
        if len(layers) > MAX_LAYERS:
            num_layers, total_bytes = 0, 0
            for layer in reversed(layers):
                layer_bytes = Folder(self.spark, f"{self.path}/{layer}").size()
                if num_layers >= 2 and layer_bytes > LAYER_GROWTH_FACTOR * total_bytes:
                    break
                num_layers = num_layers + 1
                total_bytes = total_bytes + layer_bytes
            self.compact(num_layers)

    def _add(
        self,
        base: Commit,
        df: DataFrame,
        marks: dict[str, Marker],
        clustered: bool = False,
        **flags: bool,
    ) -> None:
        """Write ``df`` and commit the next version, adding the new parts and ``marks`` to those of ``base``."""
        if base.parts:
            validate_schema(self.path, df.schema, StructType.fromJson(base.schema))
        version = base.version + 1
        schema = df.drop(SIGN_COLUMN).schema.jsonValue()
        if base.keys and not clustered:
            df = df.repartitionByRange(*base.keys)
        parts = base.parts + self._write(df, new_folder_name(version), base.keys)
        self._record(
            Commit(version, parts, schema, base.marks | marks, base.keys, **flags)
        )

    def _write(self, df: DataFrame, folder: str, keys: Sequence[str]) -> list[str]:
        """Write ``df`` to a new folder and return the parts created."""
        writer = df.write
        if keys:
            writer = df.sortWithinPartitions(*keys).write.option(
                "parquet.page.row.count.limit", PAGE_ROWS
            )
        writer.options(**FILE_OPTIONS).parquet(f"{self.path}/{folder}")
        return [folder]

    def _record(self, commit: Commit) -> None:
        self._commits.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )


class DatePartitionedTable(VersionedTable):
    """A table with a ``date`` column, partitioned by month. Date range reads scan only the matching partitions.

    Input should be clustered by month to avoid small files. Rows are not sorted by date, because
    keeping an interval's days adjacent makes files several times smaller. They are not sorted by
    month either: each task keeps one file open per month and streams rows into it.
    """

    def read_days(self, days: DateRange, schema: StructType | None = None) -> DataFrame:
        """Read the current rows for the given date range."""
        parts = [
            part for part in self.commit().parts if _partition_overlaps(part, days)
        ]
        return self.read_parts(parts, schema).filter(days.holds(col("date")))

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the current rows for the given months, each identified by its first day."""
        return self.read_parts(
            [
                part
                for part in self.commit().parts
                if get_partition_month(part) in months
            ]
        )

    def read_with_month(self) -> DataFrame:
        """Read the current rows with the ``month`` column, which enables partition pruning in filters and joins."""
        # Month partitions are nested under version folders, which are not valid partition paths.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
        return self._scan(
            self.commit().parts, self._schema().add("month", DATE), **options
        )

    def replace_months(
        self, df: DataFrame, months: Collection[date], **marks: Marker
    ) -> None:
        """Overwrite the given month partitions with ``df``. Those with no rows in ``df`` are dropped."""
        base = self.commit()
        self._add(
            replace(
                base,
                parts=[
                    part
                    for part in base.parts
                    if get_partition_month(part) not in months
                ],
            ),
            df,
            marks,
        )

    def replace_days(self, df: DataFrame, days: DateRange, **marks: Marker) -> None:
        """Overwrite the given date range with ``df``, preserving the other days in the affected partitions."""
        months = {
            get_partition_month(part)
            for part in self.commit().parts
            if _partition_overlaps(part, days)
        }
        if months:
            df = df.unionByName(
                self.read_months(months).filter(~days.holds(col("date")))
            )
        self.replace_months(df, months, **marks)

    def _write(self, df: DataFrame, folder: str, keys: Sequence[str]) -> list[str]:
        path = f"{self.path}/{folder}"
        writer = df.withColumn("month", trunc("date", "month")).write.options(
            **DAILY_FILE_OPTIONS
        )
        with recommended(df.sparkSession, MAX_FILE_WRITERS_SETTING):
            writer.partitionBy("month").parquet(path)
        return [
            f"{folder}/{partition}" for partition in Folder(self.spark, path).names()
        ]


def new_folder_name(version: int) -> str:
    """Return a unique data folder name for ``version``, so that retries do not collide with earlier attempts."""
    return f"v{version}-{uuid4().hex[:12]}"


def get_partition_month(part: str) -> date:
    """Parse the month start date from the partition path of a date-partitioned table."""
    return date.fromisoformat(part.rpartition("month=")[2])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN, "_layer")


def _get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(df, keys, ["_layer"]).drop("_layer")


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _partition_overlaps(part: str, days: DateRange) -> bool:
    return days.first.replace(day=1) <= get_partition_month(part) <= days.last
