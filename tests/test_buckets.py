"""Tests that bucketed tables persist independently of the catalog and are replaced and cleaned up like other tables."""

from pathlib import Path

import pytest

from cubbyhouse.definitions import build_definition_sql
from cubbyhouse.jobs.dossiers import (
    register_bucketed_tables,
    bucket_applications,
    dossiers,
)
from cubbyhouse.plans.register import Register
from tests.support import assert_matches_sql, get_query_plan


def test_bucketed_tables_are_registered_from_existing_warehouse_files(
    spark, odd_source, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucket_applications(
        Register(spark, odd_source), warehouse, "written_here", buckets=3
    )
    files_before = set(Path(warehouse.path).rglob("*.parquet"))

    result_df = dossiers(
        Register(spark, warehouse.path).using(
            **register_bucketed_tables(warehouse, "attached_later")
        )
    )
    assert "Exchange" not in get_query_plan(result_df)
    assert_matches_sql(
        result_df, odd_source, build_definition_sql("application_dossiers")
    )
    assert set(Path(warehouse.path).rglob("*.parquet")) == files_before


def test_registration_fails_when_warehouse_has_no_buckets(warehouse):
    with pytest.raises(FileNotFoundError, match="no buckets"):
        register_bucketed_tables(warehouse, "never_written")
