"""Test the physical plan properties that the jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col

from cubbyhouse.catalog import QUERIES
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.relational import with_membership_flag, top_n_per_key
from cubbyhouse.operators.temporal_joins import overlap_join
from cubbyhouse.operators.timelines import _split_at_midpoint, build_scd2_timeline
from tests.support import day, get_query_plan

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|Exchange SinglePartition|BroadcastExchange"
)


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_source):
    plan = get_query_plan(QUERIES["wait_time_stats"](spark, sample_source))
    assert "EqualTo(status,referred)" in plan
    assert not re.search("note|remark|recorded_at|proof", plan)


def test_cutoff_filter_is_pushed_down(spark, sample_source):
    plan = get_query_plan(QUERIES["applications_by_source"](spark, sample_source))
    assert "GreaterThanOrEqual(created_at,2019-12-31" in plan


def test_rollup_reuses_shared_intervals_instead_of_rescanning_placements(
    spark, sample_source
):
    plan = get_query_plan(QUERIES["period_rollup"](spark, sample_source))
    assert (
        plan.count("placements.parquet"),
        plan.count("application_wishes.parquet"),
    ) == (0, 2)


def test_single_day_queue_snapshot_does_not_build_timeline(spark, sample_source):
    plan = get_query_plan(QUERIES["queue_pinned"](spark, sample_source))
    assert "LeftAnti" in plan and "collect_set" not in plan


def test_selection_filters_queue_before_aggregation(spark, sample_source):
    plan = get_query_plan(QUERIES["selected_queue"](spark, sample_source))
    assert (
        plan.index("partial_sum") < plan.index("LeftSemi") and "2019-12-31" not in plan
    )


def test_bucketed_applications_join_without_shuffle_in_any_session(
    spark, sample_source, warehouse
):
    plan = get_query_plan(
        QUERIES["application_dossiers"](spark, sample_source, warehouse.path)
    )
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joins = " ".join(
        f"JOIN dossiers.{name} USING (application_id)"
        for name in ("statuses", "wishes")
    )
    assert "Exchange" not in get_query_plan(
        new_session.sql(f"SELECT * FROM dossiers.applications {joins}")
    )


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    plan = get_query_plan(
        top_n_per_key(
            spark.range(9).withColumn("key", col("id") % 2), ["key"], ["id"], 2, "rank"
        )
    )
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_split_at_midpoint_limits_distinct_subintervals_per_key(spark):
    num_days = 512
    intervals = spark.range(num_days * num_days).selectExpr(
        f"DATE'2020-01-01' + INT(id DIV {num_days}) AS valid_from",
        f"DATE'2020-01-01' + INT(id % {num_days}) AS valid_to",
    )
    assert (
        _split_at_midpoint(intervals).select("_middle", "_outer").distinct().count()
        <= num_days * num_days.bit_length()
    )


def with_own_keys(rows):
    return with_membership_flag(rows, rows, "key", "found")


def with_own_timeline(rows):
    days = DateRange(day(0), day(9))
    timeline = build_scd2_timeline(
        rows.withColumnRenamed("id", "version"), ["key"], "version"
    )
    return overlap_join(rows, days.clip(timeline), ["key"], days)


@pytest.mark.parametrize("join", [with_own_keys, with_own_timeline])
def test_aqe_splits_skewed_join_partition(spark, configure, join):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = DateRange(day(0), day(9)).throughout(
        spark.range(100_000).selectExpr("id", "IF(id % 10 = 0, id, -1) AS key")
    )
    joined = join(skewed_df)
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_query_plan(joined)


def test_status_tables_are_aligned_before_daily_expansion(spark, village_source):
    assert "hashpartitioning(date" not in get_query_plan(
        QUERIES["queue_status_alignment"](spark, village_source)
    )
