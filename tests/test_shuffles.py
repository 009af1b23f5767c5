"""Test that load steps avoid unnecessary shuffles of interval data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from cubbyhouse.operators import timelines
from cubbyhouse.operators.timelines import resolve_overlaps_by_rank
from cubbyhouse.plans.ledgers import IntervalAggregate
from cubbyhouse.plans.publishing import build_register_from_tables
from cubbyhouse.plans.register import Register
from cubbyhouse.settings import DEFAULT_DATES
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture
def claims(spark):
    start_expr = "DATE'2020-01-01' + INT(id * 7 % 90)"
    validity_exprs = [
        f"{start_expr} AS valid_from",
        f"{start_expr} + INT(id % 61) AS valid_to",
    ]
    return spark.range(600).selectExpr(
        "nullif(id % 100, 3) AS key", "nullif(id % 7, 0) AS rank", *validity_exprs
    )


@pytest.mark.parametrize("greatest", [False, True])
def test_materialized_input_with_few_candidates_per_key_is_shuffled_once(
    claims, rows_shuffled, many_tasks, greatest
):
    resolved = resolve_overlaps_by_rank(
        claims, ["key"], ["rank"], greatest, stored=True
    )
    assert rows_shuffled(resolved.collect) <= 600
    assert_same_rows(
        resolved, resolve_overlaps_by_rank(claims, ["key"], ["rank"], greatest)
    )


def test_hot_key_is_still_pre_aggregated(claims, monkeypatch):
    monkeypatch.setattr(timelines, "FEW_CANDIDATES", 5)
    assert "_middle" in get_query_plan(
        resolve_overlaps_by_rank(claims, ["key"], ["rank"], stored=True)
    )


def test_balances_are_written_range_partitioned_without_extra_shuffle(
    spark, claims, warehouse, rows_shuffled, many_tasks
):
    def build_balances():
        return IntervalAggregate(lambda _: claims, ["key"], count="children").balances(
            Register(spark, warehouse.path)
        )

    table = warehouse.table("balances")
    shuffled_on_write = rows_shuffled(
        lambda: table.sync(build_balances(), ["key", "valid_from"], clustered=True)
    )
    assert shuffled_on_write == rows_shuffled(build_balances().collect)
    assert_same_rows(table.read(), build_balances())
    file_stats = (
        table.read()
        .groupBy(input_file_name())
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    key_bounds = [
        bound
        for key_range in sorted(stats[1:] for stats in file_stats)
        for bound in key_range
    ]
    assert len(file_stats) > 1 and key_bounds == sorted(key_bounds)


def test_persisted_wishes_are_not_deduplicated_again(spark, warehouse):
    wishes = spark.sql("SELECT 1L AS application_id, 2L AS unit_id, 1 AS priority")
    register = build_register_from_tables({"wishes": wishes}, warehouse, DEFAULT_DATES)
    assert "Aggregate" not in get_query_plan(register.distinct_wishes)
    assert_same_rows(
        register.using(wishes=wishes.union(wishes)).distinct_wishes, wishes
    )
