"""Tests that daily tables are written to small files without a sort, even if the session lacks the recommended settings."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cubbyhouse.catalog import QUERIES
from cubbyhouse.operators.days import DateRange
from cubbyhouse.session import MAX_FILE_WRITERS_SETTING, recommended


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_SETTING)
    return session


@pytest.fixture
def sorted_first(plain):
    """Record, for each month-partitioned write, whether Spark was configured to sort all rows before writing."""
    original_partition_by = DataFrameWriter.partitionBy
    sort_flags = []

    def partition_by_spy(writer, *columns):
        sort_flags.append(plain.conf.get(MAX_FILE_WRITERS_SETTING) == "0")
        return original_partition_by(writer, *columns)

    with patch.object(DataFrameWriter, "partitionBy", partition_by_spy):
        yield sort_flags


def test_dated_table_write_skips_sort_and_restores_session_config(
    plain, sorted_first, warehouse
):
    table = warehouse.dated("days")
    table.replace(DateRange(date(2020, 1, 1), date(2020, 3, 31)).spine(plain))
    assert (
        sorted_first,
        table.read().count(),
        plain.conf.get(MAX_FILE_WRITERS_SETTING, None),
    ) == ([False], 91, None)


def test_recommended_setting_applies_until_last_context_exits(plain):
    first_context = recommended(plain, MAX_FILE_WRITERS_SETTING)
    second_context = recommended(plain, MAX_FILE_WRITERS_SETTING)
    with first_context:
        second_context.__enter__()
    assert plain.conf.get(MAX_FILE_WRITERS_SETTING) == "32"
    second_context.__exit__(None, None, None)
    assert plain.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_explicit_setting_is_not_overridden(plain):
    plain.conf.set(MAX_FILE_WRITERS_SETTING, "0")
    with recommended(plain, MAX_FILE_WRITERS_SETTING):
        assert plain.conf.get(MAX_FILE_WRITERS_SETTING) == "0"
    assert plain.conf.get(MAX_FILE_WRITERS_SETTING, None) == "0"


@pytest.mark.parametrize(
    "job",
    [
        "queue_detail",
        "attendance_by_age",
    ],
)
def test_job_writes_daily_rows_without_sorting(
    plain, sorted_first, village_source, job
):
    QUERIES[job](plain, village_source)
    assert set(sorted_first) == {False}
