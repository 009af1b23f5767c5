"""A directory of versioned tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.sources.files import Folder
from cubbyhouse.sources.scratch import new_scratch_path
from cubbyhouse.sources.tables import DatePartitionedTable, Marker, VersionedTable

# A commit marker named after a table plus this suffix records a version of that table.
VERSION_MARKER = "_version"


class Warehouse:
    """The tables stored under ``path``, which defaults to a new, empty scratch directory.

    If ``versions`` is given, this is a snapshot containing only the listed tables, pinned to those versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        versions: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.versions = versions
        self.path = (path or new_scratch_path(spark, "warehouse")).rstrip("/")

    def table(self, name: str) -> VersionedTable:
        """Return the table ``name``, which need not exist yet."""
        return VersionedTable(self.spark, f"{self.path}/{name}", self._version_of(name))

    def dated(self, name: str) -> DatePartitionedTable:
        """Return the table ``name``, partitioned by month."""
        return DatePartitionedTable(
            self.spark, f"{self.path}/{name}", self._version_of(name)
        )

    def version_marks(self, names: Iterable[str]) -> dict[str, Marker]:
        """Return commit markers that record the current versions of the given tables."""
        return {
            name + VERSION_MARKER: self._version_of(name)
            or self.table(name).commit().version
            for name in names
        }

    def as_of(self, markers: Mapping[str, Marker]) -> Warehouse:
        """Return a snapshot at the versions recorded by ``version_marks``. Other markers are ignored."""
        versions = {
            key.removesuffix(VERSION_MARKER): value
            for key, value in markers.items()
            if key.endswith(VERSION_MARKER)
        }
        return Warehouse(self.spark, self.path, versions)

    def snapshot(self, names: Iterable[str]) -> Warehouse:
        """Return a snapshot of the given tables, pinned to their current versions."""
        return self.as_of(self.version_marks(names))

    def store(self, name: str, df: DataFrame, **markers: Marker) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the data read back from storage."""
        table = self.table(name)
        table.replace(df, **markers)
        return table.read()

    def unused_folders(self, retained_snapshots: Iterable[Warehouse] = ()) -> list[str]:
        """List the data directories that no table needs any more, for a retention job to delete.

        A table with a marker such as ``placements_version`` is updated incrementally from that version
        of its upstream table, so the directories for that version and later ones are retained. The same
        applies to the versions pinned by ``retained_snapshots``.
        """
        tables = {
            name: self.table(name) for name in Folder(self.spark, self.path).names()
        }
        markers = [
            marker
            for table in tables.values()
            for marker in table.commit().marks.items()
        ]
        markers += [
            marker
            for snapshot in retained_snapshots
            for marker in snapshot.version_marks(snapshot.versions).items()
        ]
        return [
            folder
            for name, table in tables.items()
            if table.exists()
            for folder in table.unused_folders(
                [version for key, version in markers if key == name + VERSION_MARKER]
            )
        ]

    def _version_of(self, name: str) -> int | None:
        return None if self.versions is None else self.versions.get(name, 0)
