"""Tests that writing attendance by age shuffles each interval once, however many birthdays split it."""

from functools import partial

import pytest
from cubbyhouse.plans import attendance
from cubbyhouse.plans.register import Register
from cubbyhouse.report.facts import ATTENDANCE_BY_AGE
from cubbyhouse.settings import DEFAULT_DATES
from tests.support import assert_same_rows


@pytest.fixture
def register(spark, warehouse):
    children_df = spark.range(300).selectExpr(
        "id AS child_id", "DATE'2014-06-01' + INT(nullif(id, 7)) AS birthdate"
    )
    intervals_df = spark.range(310).selectExpr(
        "id AS child_id",
        "nullif(id % 3, 0) AS unit_id",
        "nullif(id % 2, 0) AS age_cat_id",
        "DATE'2014-12-01' + INT(id % 90) AS valid_from",
        "DATE'2021-01-01' + INT(id) AS valid_to",
    )
    return Register(spark, warehouse.path).using(
        children=children_df, attending=intervals_df
    )


@pytest.fixture
def regrouped(spark, register):
    """Return a register whose placements are split by twelve group versions. Some children and one group are unknown."""
    placements_df = spark.range(310).selectExpr(
        "id AS placement_id",
        "nullif(id, 5) AS child_id",
        "IF(id = 9, 3, id % 3) AS group_id",
        "DATE'2015-01-01' + INT(id % 20) AS valid_from",
        "DATE'2015-12-20' AS valid_to",
    )
    groups_df = spark.range(36).selectExpr(
        "id AS version_id",
        "id % 3 AS group_id",
        "id % 2 AS unit_id",
        "nullif(id % 4, 0) AS age_cat_id",
        "DATE'2015-01-01' + INT(30 * (id DIV 3)) AS valid_from",
        "DATE'2015-01-31' + INT(30 * (id DIV 3)) AS valid_to",
    )
    return register.using(placed=placements_df, groups=groups_df)


def test_birthdate_join_does_not_shuffle_intervals(regrouped, configure, rows_shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        rows_shuffled(partial(ATTENDANCE_BY_AGE.rows_to_store, regrouped, months=set()))
        < 1.5 * 12 * 310
    )


def test_early_birthdate_join_preserves_counts_with_duplicate_children(regrouped):
    with_duplicates = regrouped.using(
        children=regrouped.children.union(regrouped.children.filter("child_id < 10"))
    )
    assert_same_rows(
        attendance.by_age_gathered(with_duplicates), attendance.by_age(with_duplicates)
    )


def test_intervals_are_shuffled_before_splitting_on_birthdays(register, rows_shuffled):
    assert (
        rows_shuffled(partial(ATTENDANCE_BY_AGE.rows_to_store, register, months=set()))
        < 2 * 310
    )


def test_published_table_matches_computed_rows(register, warehouse):
    ATTENDANCE_BY_AGE.publish(register, warehouse)
    assert_same_rows(
        ATTENDANCE_BY_AGE.read(warehouse, DEFAULT_DATES),
        ATTENDANCE_BY_AGE.rows(register),
    )


def test_only_skewed_keys_are_pre_aggregated_before_shuffle(
    register, monkeypatch, rows_shuffled
):
    monkeypatch.setattr(attendance, "ROWS_PER_GATHERING", 100)
    hot_key_df = (
        register.attending.filter("child_id = 0")
        .selectExpr("*", "explode(sequence(1, 5000))")
        .drop("col")
    )
    skewed_register = register.using(attending=register.attending.union(hot_key_df))
    counts_df = attendance.by_age_gathered(skewed_register)
    assert rows_shuffled(counts_df.collect) < 3_000
    assert_same_rows(counts_df, attendance.by_age(skewed_register))
