"""Versioned tables bucketed by a single key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from a catalog. The bucket spec is therefore stored in the commit,
so any later application can register the table in its own catalog without reading or writing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cubbyhouse.sources.external import define_view, register_table
from cubbyhouse.sources.tables import Commit, VersionedTable, new_folder_name


class BucketedTable(VersionedTable):
    """A bucketed table. ``view_name`` is its database-qualified name in the catalog."""

    def replace_in_buckets(
        self, df: DataFrame, bucket_key: str, num_buckets: int, view_name: str
    ) -> None:
        """Overwrite the table with ``df``, one sorted file per bucket. Call ``attach`` to update the view."""
        version = self.commit().version + 1
        folder = new_folder_name(version)
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(
            _catalog_table_name(view_name, folder),
            "parquet",
            path=f"{self.path}/{folder}",
        )
        self._record(
            Commit(
                version,
                [folder],
                df.schema.jsonValue(),
                {"bucket_key": bucket_key, "buckets": num_buckets},
            )
        )

    def attach(self, view_name: str) -> DataFrame:
        """Atomically point ``view_name`` at the current version and return its rows.

        Catalog tables for other versions are dropped. They are external, so their files are not deleted.
        """
        if not self.exists():
            raise FileNotFoundError(f"no buckets have been stored at {self.path}")
        table_name, (database, name) = _catalog_table_name(
            view_name, *self.commit().parts
        ), view_name.split(".")
        if not self.spark.catalog.tableExists(table_name):
            register_table(self, table_name)
        define_view(self.spark, view_name, f"SELECT * FROM {table_name}")
        for row in (
            self.spark.sql(f"SHOW TABLES IN {database} LIKE '{name}__v*'")
            .filter("NOT isTemporary")
            .collect()
        ):
            if f"{database}.{row.tableName}".lower() != table_name.lower():
                self.spark.sql(f"DROP TABLE {database}.{row.tableName}")
        return self.spark.table(table_name)


def _catalog_table_name(view_name: str, folder: str) -> str:
    return f"{view_name}__{folder.replace('-', '_')}"
