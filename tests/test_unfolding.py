"""Test that intervals are expanded to daily rows for writing with a bounded number of rows per task."""

from datetime import date

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id, trunc

from cubbyhouse.operators import unfolding
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.unfolding import expand_for_write
from tests.support import assert_same_rows

DAYS = DateRange(date(2019, 11, 20), date(2021, 2, 1))


@pytest.fixture
def intervals(spark):
    start_expr = "DATE'2019-10-01' + INT(id % 500)"
    end_expr = f"IF(id % 7 = 0, NULL, {start_expr} + INT(id * 37 % 400))"
    return spark.range(600).selectExpr(
        "nullif(id, 3) AS key", f"{start_expr} AS valid_from", f"{end_expr} AS valid_to"
    )


@pytest.mark.parametrize(("days", "limit"), [(DAYS, 10_000), (DAYS.month_starts, 400)])
def test_rows_and_months_per_task_are_bounded(intervals, monkeypatch, days, limit):
    monkeypatch.setattr(unfolding, "ROWS_PER_TASK", limit)
    expanded_df = expand_for_write(intervals, days)
    assert_same_rows(expanded_df, days.expand(intervals))
    partition_stats = expanded_df.groupBy(spark_partition_id()).agg(
        count("*"), count_distinct(trunc("date", "month"))
    )
    assert all(
        size < 1.5 * limit and month_count <= unfolding.PERIOD_MONTHS
        for _, size, month_count in partition_stats.collect()
    )


def test_expands_only_requested_months(intervals):
    months = {date(2019, 11, 1), date(2020, 2, 1), date(2020, 6, 1), date(2020, 7, 1)}
    expected = DAYS.expand(intervals).filter(trunc("date", "month").isin(months))
    assert_same_rows(expand_for_write(intervals, DAYS, months), expected)
    assert expand_for_write(intervals, DAYS, {date(2000, 1, 1)}).isEmpty()


def test_consecutive_months_are_shuffled_as_one_interval(spark, rows_shuffled):
    expanded_df = expand_for_write(
        DAYS.throughout(spark.range(100)),
        DAYS,
        {date(2020, month, 1) for month in (1, 2, 3, 5, 6)},
    )
    assert rows_shuffled(expanded_df.collect) == 2 * 100
    assert expanded_df.count() == 100 * (31 + 29 + 31 + 31 + 30)


@pytest.mark.parametrize("days", [DAYS, DAYS.month_starts])
def test_consecutive_months_can_cross_period_and_date_range_boundaries(intervals, days):
    months = {
        date(2019, 10, 1),
        date(2019, 11, 1),
        date(2019, 12, 1),
        date(2020, 1, 1),
        date(2021, 2, 1),
    }
    expected = days.expand(intervals).filter(trunc("date", "month").isin(months))
    assert_same_rows(
        expand_for_write(intervals, days, months | {date(9999, 12, 1)}), expected
    )
    assert expand_for_write(intervals, days, set()).isEmpty()


def test_evenly_partitioned_large_periods_expand_without_shuffle(
    spark, monkeypatch, rows_shuffled
):
    monkeypatch.setattr(unfolding, "ROWS_PER_TASK", 5_000)
    full_range_intervals = DAYS.throughout(spark.range(0, 80, 1, 8))
    expanded_df = expand_for_write(full_range_intervals, DAYS)
    assert rows_shuffled(expanded_df.collect) == 0
    assert_same_rows(expanded_df, DAYS.expand(full_range_intervals))
    assert (
        max(
            size
            for _, size in expanded_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 5_000
    )


def test_large_period_in_single_partition_is_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(unfolding, "ROWS_PER_TASK", 20_000)
    expanded_df = expand_for_write(DAYS.throughout(spark.range(0, 400, 1, 1)), DAYS)
    assert (
        max(
            size
            for _, size in expanded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000
    )
