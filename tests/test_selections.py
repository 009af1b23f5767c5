"""Test selection filtering on a small hand-built data model and on the full report model."""

from collections import Counter

import pytest
from cubbyhouse.operators.associations import TableLink, Selection
from cubbyhouse.operators.days import DateRange
from cubbyhouse.plans.register import Register
from cubbyhouse.report.selections import (
    REPORT_LINKS,
    build_linked_tables,
    selection_states,
)
from cubbyhouse.settings import DEFAULT_DATES
from tests.support import to_multiset, day, get_query_plan

JULY = DateRange(day(1), day(31))
LINKS = [
    TableLink("towns", "units", ("town",)),
    TableLink("units", "queue", ("unit",)),
    TableLink("units", "groups", ("unit",)),
]


@pytest.fixture
def tables(spark):
    return {
        "towns": spark.createDataFrame(
            [(1, "north"), (2, "south"), (3, None)], "town int, side string"
        ),
        "units": spark.createDataFrame(
            [(10, 1), (11, 1), (20, 2), (30, 3)], "unit int, town int"
        ),
        "queue": spark.createDataFrame(
            [(10, 2), (10, 2), (11, 3), (20, 2), (99, 4)], "unit int, age int"
        ),
        "groups": spark.createDataFrame(
            [(10, "day"), (11, "night"), (20, "week")], "unit int, mode string"
        ),
        "labels": spark.createDataFrame([(" ",)], "`labels.text` string"),
    }


def test_selection_propagates_to_linked_tables_without_fan_out(tables):
    selection = Selection(tables, LINKS, {"side": ["north"], "age": [2]}, JULY)
    assert to_multiset(selection.rows("queue")) == Counter({(10, 2): 2})
    assert to_multiset(selection.rows("groups")) == Counter([(10, "day")])


def test_states(tables):
    states = (
        Selection(tables, LINKS, {"side": ["north"], "age": [2, 4]}, JULY)
        .states()
        .collect()
    )
    by_state = {
        state: {(row.field, row.value) for row in states if row.state == state}
        for *_, state in states
    }
    assert by_state["selected"] == {("side", "north"), ("age", "2"), ("age", "4")}
    assert by_state["possible"] == {
        ("town", "1"),
        ("unit", "10"),
        ("mode", "day"),
        ("labels.text", " "),
    }
    assert len(states) == 17


def test_empty_selection_marks_all_values_possible(tables):
    assert to_multiset(
        Selection(tables, LINKS, {}, JULY).states().select("state")
    ) == Counter({("possible",): 17})


def test_interval_tables_filter_each_other_by_date_overlap(spark):
    validity_schema = "valid_from date, valid_to date"
    queue = [
        (None, 2, day(1), day(5)),
        (None, 2, day(3), day(7)),
        (None, 3, day(7), day(9)),
        (1, 2, day(1), day(2)),
    ]
    groups = [(None, "day", day(4), day(20)), (1, "night", day(2), day(20))]
    tables = {
        "queue": spark.createDataFrame(queue, f"unit int, age int, {validity_schema}"),
        "groups": spark.createDataFrame(
            groups, f"unit int, mode string, {validity_schema}"
        ),
    }
    selection = Selection(
        tables, [TableLink("queue", "groups", ("unit",))], {"age": [2]}, JULY
    )
    assert to_multiset(selection.rows("groups")) == Counter(
        [(None, "day", day(4), day(7))]
    )


def test_rejects_cyclic_links_and_unknown_fields(tables):
    with pytest.raises(ValueError, match="loop"):
        Selection(tables, [*LINKS, TableLink("queue", "groups", ("unit",))], {}, JULY)
    with pytest.raises(ValueError, match="colour"):
        Selection(tables, LINKS, {"colour": ["red"]}, JULY)


@pytest.fixture(scope="module")
def village_tables(spark, village_source):
    return build_linked_tables(Register(spark, village_source))


@pytest.mark.parametrize(
    ("chosen", "units", "children", "months"),
    [
        ({"unitName": ["Birch"]}, {1}, {1, 3, 4, 5}, range(1, 9)),
        ({"unitID": [1]}, {1}, {1, 3, 4, 5}, range(1, 9)),
        ({"unitID": [3]}, {3}, set(), []),
        ({"MO_name": ["South"]}, {2, 3}, {2, 6}, range(3, 9)),
        ({"moID": [2]}, {2, 3}, {2, 6}, range(3, 9)),
        # Children 4 and 5 are referred from 11 April onward, while child 3 is queued for the same kindergarten.
        ({"q_status_fdm": ["referred"]}, {1}, {3, 4, 5}, range(4, 9)),
        # Only child 6 is under three, and is queued from 10 June onward.
        ({"age_fdm_1": [1]}, {2}, {6}, range(6, 9)),
        ({"priv_status": [1]}, {2}, {6}, range(6, 9)),
    ],
    ids=lambda value: str(value) if isinstance(value, dict) else "",
)
def test_shared_fields_filter_like_single_table_fields(
    village_tables, chosen, units, children, months
):
    selection = Selection(village_tables, REPORT_LINKS, chosen, DEFAULT_DATES.history)
    fields = {"Units": "unitID", "Child_quene": "child_quene_id", "CALENDAR": "MONTHID"}
    for (table, field), values in zip(fields.items(), (units, children, months)):
        assert {row[0] for row in selection.rows(table).select(field).collect()} == set(
            values
        ), field


def test_date_range_filter_is_pushed_down(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    validity_schema = "valid_from date, valid_to date"
    weeks = spark.createDataFrame(
        [(1, day(1), day(8)), (2, day(8), day(15))], f"week int, {validity_schema}"
    )
    stays = [
        (1, day(1), day(8)),
        (2, day(1), day(9)),
        (3, day(14), day(20)),
        (4, day(15), day(20)),
    ]
    spark.createDataFrame(stays, f"child int, {validity_schema}").write.parquet(
        f"{tmp_path}/stays"
    )
    tables = {"weeks": weeks, "stays": spark.read.parquet(f"{tmp_path}/stays")}
    links = [TableLink("weeks", "stays")]
    filtered_df = Selection(tables, links, {"week": [2]}, JULY).rows("stays")
    assert "LessThan(valid_from,2020-07-15)" in get_query_plan(filtered_df)
    assert to_multiset(filtered_df) == Counter(
        [(2, day(8), day(9)), (3, day(14), day(15))]
    )
    assert Selection(tables, links, {"week": [3]}, JULY).rows("stays").isEmpty()


def test_states_cover_all_fields_of_wide_table(spark):
    wide_df = spark.range(2).selectExpr(*[f"id + {i} AS f{i}" for i in range(65)])
    other_field_states = [
        (f"f{n}", str(n + row), ("possible", "excluded")[row])
        for n in range(1, 65)
        for row in (0, 1)
    ]
    expected = Counter(
        [("f0", "0", "selected"), ("f0", "1", "excluded"), *other_field_states]
    )
    assert (
        to_multiset(Selection({"wide": wide_df}, [], {"f0": [0]}, JULY).states())
        == expected
    )
