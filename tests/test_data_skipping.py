"""Tests that keyed tables apply signed deltas and that rows read scale with batch size rather than table size."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import xxhash64
from cubbyhouse.operators.key_ranges import (
    MAX_CELLS,
    build_range_filter,
    merge_closest_ranges,
)
from cubbyhouse.operators.relational import consolidate_changes
from cubbyhouse.sources.tables import PAGE_ROWS
from cubbyhouse.streaming.applications import (
    UNMATCHED_REFERRALS,
    _match_referrals,
    read_referral_notices,
)
from cubbyhouse.streaming.placements import GROUP_HEADCOUNTS, update_group_headcounts
from tests.support import to_multiset, day

TABLE_ROWS = 400_000
SCATTERED_IDS = "3, 90001, 200002, 333333"


@pytest.fixture
def rows_read(spark, many_tasks):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_metrics.metricRegistry().counter("recordsRead")

    def measure(action) -> int:
        before = counter.getCount()
        action()
        return counter.getCount() - before

    return measure


def placements(ids_df, hour: int):
    """Build placements whose child ids are uncorrelated with placement ids. Each hour moves them to the next group."""
    return ids_df.selectExpr(
        "bigint(id) AS placement_id",
        "xxhash64(bigint(id)) AS child_id",
        f"bigint(id % 100 + {hour}) AS group_id",
        "DATE'2020-01-01' AS start_date",
        "CAST(NULL AS DATE) AS end_date",
        f"TIMESTAMP_NTZ'2020-01-01 0{hour}:00:00' AS updated_at",
        "DATE'2020-01-02' AS extracted_on",
    )


def test_merging_ranges_preserves_widest_gaps():
    ranges = [(1, 1), (2, 4), (9, 9), (100, 120), (2**63 - 1, 2**63 - 1)]
    assert merge_closest_ranges(ranges, 9) == [(1, 4), *ranges[2:]]
    assert merge_closest_ranges(ranges, 2) == [(1, 120), ranges[-1]]
    assert merge_closest_ranges([], 2) == []


@pytest.mark.parametrize("count", [0, 50, 3 * MAX_CELLS])
def test_range_filter_matches_all_keys_and_excludes_distant_values(spark, count):
    edge_keys_df = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "id long"
    ).limit(count)
    keys_df = spark.range(0, 3 * count, 3).union(edge_keys_df)
    range_filter = build_range_filter(keys_df, "id", max_ranges=40)
    assert keys_df.filter(range_filter).count() == keys_df.count()
    assert spark.range(10**6, 10**6 + 9).filter(range_filter).isEmpty()


def test_signed_deltas_reproduce_snapshots_across_compaction(spark, warehouse):
    table = warehouse.table("pairs")
    rng = Random(1)
    snapshots = {}
    for step in range(5):
        rows = Counter(
            (key, rng.choice("ab")) for key in [None, *range(30)] if rng.random() < 0.7
        )
        table.sync(
            spark.createDataFrame(list(rows), "key int, value string").coalesce(1),
            ["key"],
        )
        snapshots[table.commit().version] = rows
        if step == 3:
            table.compact(3)
    assert (
        to_multiset(table.read()) == rows
        and to_multiset(table.read_version(2)) == snapshots[2]
    )
    assert to_multiset(table.look_up(spark.sql("SELECT 'a' AS value"))) == Counter(
        row for row in rows if row[1] == "a"
    )
    expected_changes = [(*row, 1) for row in rows - snapshots[2]] + [
        (*row, -1) for row in snapshots[2] - rows
    ]
    assert to_multiset(consolidate_changes(table.changes_since(2))) == Counter(
        expected_changes
    )
    last_commit = table.commit()
    table.sync(table.read(), ["key"])
    assert table.commit() == last_commit


def test_lookup_of_scattered_keys_reads_one_page_per_key(spark, warehouse, rows_read):
    table = warehouse.table("large")
    keys_df = spark.range(7, 2_000_000, 10_000)
    table.sync(spark.range(2_000_000).withColumn("value", xxhash64("id")), ["id"])
    result_df = table.look_up(keys_df)
    assert len(result_df.inputFiles()) >= 8
    assert 200 <= rows_read(lambda: result_df.collect()[199]) <= 210 * PAGE_ROWS


def test_referral_batch_reads_only_matching_pages(spark, warehouse, rows_read):
    def make_headers(ids_df):
        return ids_df.selectExpr(
            "bigint(id) AS application_id",
            "xxhash64(id) AS child_id",
            "current_date() create_date",
        )

    def make_referrals(ids_df, seq):
        columns = [
            "bigint(id) AS application_id",
            f"{seq} AS seq",
            "xxhash64(id) AS unit_id",
        ]
        return ids_df.selectExpr(*columns, "DATE'2020-07-01' AS status_date")

    _match_referrals(
        make_headers(spark.range(0, TABLE_ROWS, 2)),
        make_referrals(spark.range(TABLE_ROWS), 1),
        warehouse,
    )
    late_ids_df = spark.sql(f"SELECT explode(array({SCATTERED_IDS})) AS id")
    assert (
        rows_read(
            lambda: _match_referrals(
                make_headers(late_ids_df), make_referrals(late_ids_df, 2), warehouse
            )
        )
        <= 15 * PAGE_ROWS
    )
    assert read_referral_notices(warehouse).count() == TABLE_ROWS // 2 + 3 + 4
    assert warehouse.table(UNMATCHED_REFERRALS).read().count() == TABLE_ROWS // 2 - 3
