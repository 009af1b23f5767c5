"""Tests that repartitioning by key scales the number of partitions with the input, keeping their size bounded."""

from pyspark.sql.functions import spark_partition_id
from cubbyhouse.operators import relational, timelines
from cubbyhouse.operators.days import DateRange
from cubbyhouse.report.facts import queue_detail
from tests.support import assert_same_rows, day


def test_overlap_resolution_bounds_partition_size_for_large_stored_input(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_GATHERING", 200, raising=False)
    ranked_df = spark.range(800 * spark.sparkContext.defaultParallelism).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id"
    )
    candidates_df = DateRange(day(1), day(9)).throughout(ranked_df)
    resolved_df = timelines.resolve_overlaps_by_rank(
        candidates_df, ["key"], ["id"], stored=True
    )
    assert (
        max(
            size
            for _, size in resolved_df.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )
    assert_same_rows(resolved_df, candidates_df.filter("id % 2 = 0"))
