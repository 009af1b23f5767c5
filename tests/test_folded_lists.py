"""Tests that daily lists store each interval once and expand it to daily rows without shuffling the expanded rows."""

import pytest
from pyspark.sql.functions import spark_partition_id
from cubbyhouse.operators import unfolding
from cubbyhouse.operators.days import DateRange
from cubbyhouse.sources.scratch import materialize
from tests.support import assert_same_rows, day


@pytest.mark.parametrize(("readers", "shuffled"), [(16, 0), (1, 800)])
def test_oversized_partitions_are_split_across_tasks(
    spark, configure, monkeypatch, rows_shuffled, readers, shuffled
):
    monkeypatch.setattr(unfolding, "ROWS_PER_TASK", 3_000)
    monkeypatch.setattr(unfolding, "MAX_READERS", readers, raising=False)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    date_range = DateRange(day(1), day(30))
    intervals_df = materialize(date_range.throughout(spark.range(0, 800, 1, 4)))
    daily_df = unfolding.expand_for_write(intervals_df, date_range)
    assert rows_shuffled(daily_df.collect) == shuffled
    assert_same_rows(daily_df, date_range.expand(intervals_df))
    assert (
        max(
            size for _, size in daily_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4_500
    )
