"""Test ranking, allocation, quantiles and co-occurrence against sequential reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from cubbyhouse.operators import cooccurrence, matching
from cubbyhouse.operators.cooccurrence import top_cooccurring_items
from cubbyhouse.operators.matching import allocate
from cubbyhouse.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    running_sum,
    with_next_row,
)
from cubbyhouse.operators.quantiles import histogram_summary
from cubbyhouse.plans.applications import rank_wishes
from cubbyhouse.sources.scratch import materialize
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lopsided(spark):
    """Return a range-sliced DataFrame with one hot key, and the same rows as ordered lists by key."""
    rng = Random(1)
    rows = [
        (rng.choice([1] * 8 + [0, 2, None]), position, rng.randint(-3, 3))
        for position in range(500)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return (
        assign_range_slices(
            spark.createDataFrame(rows, "key int, position int, value int"),
            ["key", "position"],
        ),
        groups,
    )


def test_hot_key_is_split_across_slices(lopsided):
    sizes = [
        row["count"]
        for row in lopsided[0].filter("key = 1").groupBy(SLICE_COLUMN).count().collect()
    ]
    assert len(sizes) >= 5 and max(sizes) < 100


def test_running_sum(lopsided):
    sliced_df, groups = lopsided
    result_df = running_sum(
        sliced_df, ["key"], ["position"], col("value"), "so_far", total="total"
    )
    assert to_multiset(result_df.select("position", "so_far", "total")) == Counter(
        (row[1], running_total, sum(other[2] for other in group))
        for group in groups.values()
        for row, running_total in zip(group, accumulate(row[2] for row in group))
    )


def test_next_row_crosses_slices_but_not_groups(lopsided):
    sliced_df, groups = lopsided
    result_df = with_next_row(sliced_df, ["key"], ["position"], ["value"]).selectExpr(
        "position", "next.position AS following"
    )
    assert to_multiset(result_df) == Counter(
        (row[1], next_row and next_row[1])
        for group in groups.values()
        for row, next_row in zip(group, [*group[1:], None])
    )


def reference_allocation(wishes, places):
    remaining_capacity, assignments = dict(places), []
    for applicant, preferences in sorted(wishes.items()):
        place = next(
            (place for place in preferences if (remaining_capacity[place] or 0) > 0),
            None,
        )
        if place is not None:
            remaining_capacity[place] -= 1
            assignments.append((applicant, place))
    return assignments


def random_matching_problem(seed):
    rng = Random(seed)
    places = {place: rng.choice([None, -1, 0, 1, 2, 5, 30]) for place in range(14)}
    return {
        applicant: rng.sample(range(14), rng.randint(1, 6)) for applicant in range(120)
    }, places


def make_displacement_chain():
    """Build a matching problem where each applicant is displaced from their first choice by the previous one."""
    return {
        applicant: sorted({max(applicant - 1, 0), applicant}) for applicant in range(6)
    }, dict.fromkeys(range(6), 1)


@pytest.mark.parametrize(
    ("wishes", "places"),
    [random_matching_problem(1), random_matching_problem(2), make_displacement_chain()],
)
def test_allocate_matches_sequential_allocation_in_rank_order(spark, wishes, places):
    rows = [
        (applicant, place, preference, applicant, places[place])
        for applicant, preferences in wishes.items()
        for preference, place in enumerate(preferences)
    ]
    choices = spark.createDataFrame(
        rows, "applicant int, place int, preference int, rank int, room int"
    )
    assignments = allocate(choices, "applicant", "place", "preference", "rank", "room")
    assert to_multiset(assignments.select("applicant", "place")) == Counter(
        reference_allocation(wishes, places)
    )


def test_later_allocation_iterations_read_only_unresolved_rows(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    chain = spark.range(1, 8).selectExpr(
        "id DIV 2 AS applicant", "(id - 1) DIV 2 AS place", "id AS preference"
    )
    uncontested = spark.range(100, 1100).selectExpr(
        "id AS applicant", "id AS place", "0L AS preference"
    )
    choices = chain.union(uncontested).selectExpr("*", "applicant AS rank", "1 AS room")
    assignments = allocate(choices, "applicant", "place", "preference", "rank", "room")
    assert (
        assignments.filter("applicant = place").count() == assignments.count() == 1004
    )
    first_count, *later_counts = [df.count() for df in materialized]
    assert first_count == 1007 and later_counts and max(later_counts) <= 5


def test_rank_wishes_splits_hot_key_across_tasks(spark, many_tasks):
    wishes = spark.range(30_000).selectExpr(
        "IF(id < 10000, 0, id) AS application_id", "id AS unit_id", "1 AS priority"
    )
    ranked = (
        rank_wishes(wishes)
        .withColumn("task", spark_partition_id())
        .filter("application_id = 0")
        .collect()
    )
    assert sorted(row[1:3] for row in ranked) == [
        (unit, unit + 1) for unit in range(10_000)
    ]
    assert len({row.task for row in ranked}) > 1


def test_histogram_percentiles_are_exact(spark):
    rng = Random(3)
    values = {
        key: sorted(rng.randint(-5, 20) for _ in range(size))
        for key, size in enumerate([1, 2, 10, 11, 100])
    }
    rows = [
        (key, value, count)
        for key, observed in values.items()
        for value, count in Counter(observed).items()
    ]
    histogram = spark.createDataFrame(rows, "key int, value int, weight long")
    summary = histogram_summary(
        histogram, ["key"], "value", "weight", {"median": 50, "p90": 90, "top": 100}
    )
    assert to_multiset(summary.drop("mean")) == Counter(
        (
            key,
            len(observed),
            *[
                observed[ceil(percent * len(observed) / 100) - 1]
                for percent in (50, 90, 100)
            ],
        )
        for key, observed in values.items()
    )


@pytest.mark.parametrize(
    ("long_basket", "colliding"), [(0, False), (0, True), (4, False), (100, False)]
)
def test_top_cooccurring_items_is_exact_for_any_basket_size_threshold(
    spark, monkeypatch, long_basket, colliding
):
    monkeypatch.setattr(cooccurrence, "TILE", 3)
    if colliding:
        monkeypatch.setattr(cooccurrence, "_fingerprint", lambda: F.max(lit(0)))
    rng = Random(4)
    baskets = [
        rng.sample(range(30), size)
        for size in [1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 12, 20, 28]
    ] + [[40], [41, 42]]
    baskets_by_item = defaultdict(set)
    for basket, items in enumerate(baskets):
        for item in items:
            baskets_by_item[item].add(basket)
    expected = Counter()
    for item, item_baskets in baskets_by_item.items():
        partners = sorted(
            (-len(item_baskets & other_baskets), other)
            for other, other_baskets in baskets_by_item.items()
            if other != item
        )
        for rank, (negated_count, other) in enumerate(partners[:3], start=1):
            if negated_count:
                expected[
                    item,
                    rank,
                    other,
                    -negated_count,
                    round(
                        -negated_count / len(item_baskets | baskets_by_item[other]), 9
                    ),
                ] += 1
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    assert (
        to_multiset(
            top_cooccurring_items(
                spark.createDataFrame(basket_items, "basket int, item int"),
                3,
                long_basket,
            )
        )
        == expected
    )


def test_basket_containing_every_item_avoids_pair_explosion(spark):
    basket_items = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    assert (
        top_cooccurring_items(basket_items, 3)
        .filter("partner <= 3 AND shared = 1")
        .count()
        == 600_000
    )
