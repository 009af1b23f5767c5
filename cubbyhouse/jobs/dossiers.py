"""Bucket the application tables by ``application_id`` so that joining them needs no shuffle.

Headers, statuses, wishes and privileges are repeatedly joined on this key. Writing them once with
the same bucketing lets Spark join each bucket directly to the matching buckets of the other tables.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cubbyhouse.jobs.loads import CLEAN_FEEDS
from cubbyhouse.operators.relational import coalesce_zero
from cubbyhouse.plans.applications import STATUS_ORDER, is_open, wish_order
from cubbyhouse.plans.changes import APPLICATION_TABLES
from cubbyhouse.plans.register import Register
from cubbyhouse.session import run_concurrently
from cubbyhouse.sources.buckets import BucketedTable
from cubbyhouse.sources.external import create_database
from cubbyhouse.sources.warehouse import Warehouse

DATABASE = "dossiers"


def bucket_applications(
    register: Register,
    warehouse: Warehouse,
    database: str = DATABASE,
    buckets: int | None = None,
) -> Register:
    """Write the four bucketed tables, register them in ``database`` and return a ``Register`` that reads them.

    Bucketing metadata lives in the catalog, so each table is a view over a new catalog table, which a
    rerun swaps atomically. The default is one bucket per shuffle partition. Rows are deduplicated before
    bucketing, but all distinct rows of an application share a bucket. If one application makes up a large
    part of a table, use the unbucketed tables, whose joins can split a skewed key.
    """
    buckets = buckets or int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    create_database(warehouse, database)

    def write_bucketed(name: str, df: DataFrame) -> None:
        _get_bucketed_table(warehouse, name).replace_in_buckets(
            df, "application_id", buckets, f"{database}.{name}"
        )

    run_concurrently(
        {
            name: partial(write_bucketed, name, CLEAN_FEEDS[name](register))
            for name in APPLICATION_TABLES
        }
    )
    return register.using(**register_bucketed_tables(warehouse, database))


def register_bucketed_tables(
    warehouse: Warehouse, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Register the warehouse's four bucketed tables in ``database`` and return them.

    No rows are read or written. This is all a Spark application with a new catalog needs to join
    the tables without a shuffle.
    """
    create_database(warehouse, database)
    return {
        name: _get_bucketed_table(warehouse, name).attach(f"{database}.{name}")
        for name in APPLICATION_TABLES
    }


def dossiers(register: Register) -> DataFrame:
    """Return one row per application with its latest status, first choice, and status, wish and privilege counts."""
    status_summary = register.statuses.groupBy("application_id").agg(
        F.max(struct(*STATUS_ORDER, "status")).alias("last"),
        count("*").alias("status_cnt"),
    )
    wish_summary = register.wishes.groupBy("application_id").agg(
        F.min(wish_order())["unit_id"].alias("first_unit_id"),
        count("*").alias("wish_cnt"),
    )
    privilege_summary = register.privileges.groupBy("application_id").agg(
        count("*").alias("privilege_cnt")
    )
    joined = register.applications
    for summary in (status_summary, wish_summary, privilege_summary):
        joined = joined.join(summary, "application_id", "left")
    return joined.select(
        "application_id",
        "child_id",
        "create_date",
        "last.status",
        "last.status_date",
        is_open(col("last.status")).alias("is_open"),
        "first_unit_id",
        *[
            coalesce_zero(name).alias(name)
            for name in ("status_cnt", "wish_cnt", "privilege_cnt")
        ],
    )


def application_dossiers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write applications and their details as bucketed tables and return one summary row per application."""
    # Use a unique database name so scratch tables cannot collide with those of a real warehouse.
    database = DATABASE if warehouse else f"{DATABASE}_{uuid4().hex}"
    return dossiers(
        bucket_applications(
            Register(spark, source), Warehouse(spark, warehouse), database
        )
    )


def _get_bucketed_table(warehouse: Warehouse, name: str) -> BucketedTable:
    return BucketedTable(warehouse.spark, f"{warehouse.path}/bucketed_{name}")
