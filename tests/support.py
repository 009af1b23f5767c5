"""Test helpers for writing small feeds and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from datetime import date, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cubbyhouse.settings import DEFAULT_DATES
from cubbyhouse.sources.feeds import FEED_SCHEMAS
from cubbyhouse.sources.tables import Commit, VersionedTable

MID_MAY_DATES = replace(DEFAULT_DATES, load_date=date(2021, 5, 15))


def write_feed(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file for a feed. Columns omitted from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(FEED_SCHEMAS[name])), path
    )


def write_feeds(source_dir: Path, **feeds: list[dict]) -> str:
    """Write a complete source directory and return its path. Omitted feeds are written empty."""
    for name in FEED_SCHEMAS:
        write_feed(source_dir / f"{name}.parquet", name, feeds.get(name, []))
    return str(source_dir)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the feeds in a source directory."""
    with duckdb.connect() as connection:
        for name in FEED_SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*[column.to_pylist() for column in table.columns])
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"surplus rows {extra[:5]}, missing rows {missing[:5]}"


def assert_matches_sql(actual_df: DataFrame, source: str, sql: str) -> None:
    """Assert that the DataFrame and the SQL result match in column names, order, types and rows, including duplicates."""
    actual = actual_df.toArrow()
    expected = run_sql(source, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} is not {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"
    assert_same_rows(actual, expected)


@contextmanager
def stopped_before_commit(name: str) -> Iterator[None]:
    """Inject a failure between writing and committing table ``name``, and expect the block to raise it."""
    original_record = VersionedTable._record

    def record_or_fail(table: VersionedTable, commit: Commit) -> None:
        if Path(table.path).name == name:
            raise RuntimeError("stopped by the test")
        original_record(table, commit)

    with patch.object(VersionedTable, "_record", record_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def day(day_of_month: int) -> date:
    """Return the given day of July 2020. Out-of-range values roll over into earlier or later months."""
    return date(2020, 6, 30) + timedelta(days=day_of_month)


def days_between(start: date, end: date) -> Iterator[date]:
    """Iterate over the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (start + timedelta(days=offset) for offset in range((end - start).days))
