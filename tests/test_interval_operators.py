"""Test the interval operators against brute-force, day-by-day reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from cubbyhouse.operators.ageing import AgeBands, split_by_age
from cubbyhouse.operators.days import DateRange
from cubbyhouse.operators.precedence import count_ahead
from cubbyhouse.operators.temporal_joins import as_of_join, overlap_join
from cubbyhouse.operators.timelines import (
    resolve_overlaps_by_rank,
    fill_gaps,
    merge_adjacent_intervals,
    build_state_timeline,
    build_scd2_timeline,
)
from cubbyhouse.operators.totals import (
    drill_across,
    densify_counts,
    aggregate_intervals,
)
from tests.support import to_multiset, day, days_between

INTERVAL_SCHEMA = "key int, value int, valid_from date, valid_to date"
DATE_RANGE = DateRange(day(-300), day(1000))


def random_intervals(seed, count=120, keys=(1, 1, 1, 2, 3, None)):
    rng = Random(seed)
    starts = [rng.randrange(-400, 1100) for _ in range(count)]
    return [
        (
            rng.choice(keys),
            value,
            day(start),
            day(start + rng.choice([0, 1, 2, 30, 64, 700])),
        )
        for value, start in enumerate(starts)
    ]


def covered(start, end, days=DATE_RANGE):
    dates_in_range = (
        dt for dt in days_between(start, end) if days.first <= dt <= days.last
    )
    return [dt for dt in dates_in_range if dt.day == 1 or not days.monthly]


@pytest.mark.parametrize(
    "days",
    [
        DATE_RANGE,
        DATE_RANGE.month_starts,
        DateRange(day(5), day(5)),
        DateRange(day(5), day(4)),
    ],
)
def test_expand(spark, days):
    rows = random_intervals(1)
    expected = Counter(
        (dt, key, value)
        for key, value, start, end in rows
        for dt in covered(start, end, days)
    )
    intervals = spark.createDataFrame(rows, INTERVAL_SCHEMA)
    assert to_multiset(days.expand(intervals)) == expected
    assert (
        to_multiset(days.expand(days.cut_by_month(intervals).drop("month"))) == expected
    )


@pytest.mark.parametrize("days", [DATE_RANGE, DATE_RANGE.month_starts])
def test_aggregate_intervals_matches_daily_group_by(spark, days):
    rows = [
        (key, value % 5 - 1 if value % 3 else None, *bounds)
        for key, value, *bounds in random_intervals(2)
    ]
    groups = defaultdict(list)
    for key, value, start, end in rows:
        for dt in covered(start, end, days):
            groups[dt, key].append(value)
    expected = Counter(
        (
            *group,
            (
                sum(non_null)
                if (non_null := [value for value in values if value is not None])
                else None
            ),
            len(values),
        )
        for group, values in groups.items()
    )
    totals = aggregate_intervals(
        spark.createDataFrame(rows, INTERVAL_SCHEMA),
        ["key"],
        days,
        ["value"],
        count="rows",
    )
    assert to_multiset(days.expand(totals)) == expected


def test_drill_across_does_not_fan_out(spark):
    left_df = spark.createDataFrame(
        [(1, 2, day(1), day(3)), (1, 3, day(1), day(2))], INTERVAL_SCHEMA
    )
    right_df = spark.createDataFrame(
        [(1, 7, day(2), day(4))] * 2, INTERVAL_SCHEMA
    ).withColumnRenamed("value", "other")
    assert to_multiset(
        DATE_RANGE.expand(drill_across([left_df, right_df], ["key"], DATE_RANGE))
    ) == Counter([(day(1), 1, 5, 0), (day(2), 1, 2, 14), (day(3), 1, 0, 14)])


def test_densify_counts_includes_only_dimension_members(spark):
    days = DateRange(day(1), day(2))
    intervals = spark.createDataFrame(
        [(1, 0, day(2), None), (9, 0, day(1), None)], INTERVAL_SCHEMA
    )
    counts = densify_counts(
        intervals, spark.createDataFrame([(1,), (2,)], "key int"), "key", days, "rows"
    )
    assert to_multiset(days.expand(counts)) == Counter(
        [(day(1), 1, 0), (day(2), 1, 1), (day(1), 2, 0), (day(2), 2, 0)]
    )


def test_scd2_timeline_never_reopens_superseded_version(spark):
    change_log = [
        (1, 1, day(1), None),
        (1, 1, day(1), None),
        (1, 2, day(5), day(4)),
        (1, 3, day(8), None),
        (1, 4, day(8), day(9)),
        (1, 5, day(9), None),
    ]
    timeline = build_scd2_timeline(
        spark.createDataFrame(change_log, INTERVAL_SCHEMA),
        ["key"],
        "value",
        cut_flag="cut",
    )
    assert to_multiset(timeline) == Counter(
        [
            (1, 1, day(1), day(5), True),
            (1, 4, day(8), day(9), False),
            (1, 5, day(9), None, False),
        ]
    )


def test_state_timeline_merges_consecutive_equal_states(spark):
    events = [
        (1, 1, day(1), "a"),
        (1, 2, day(2), "b"),
        (1, 3, day(2), "a"),
        (1, 0, day(4), "b"),
    ]
    events_df = spark.createDataFrame(
        events, "key int, seq int, valid_from date, state string"
    )
    assert to_multiset(
        build_state_timeline(events_df, ["key"], "seq", "state")
    ) == Counter([(1, "a", day(1), day(4)), (1, "b", day(4), None)])


def test_merge_adjacent_intervals_requires_contiguity_and_equal_values(spark):
    rows = [
        (1, None, day(1), day(2)),
        (1, None, day(2), day(4)),
        (1, 5, day(4), day(5)),
        (1, 5, day(6), day(7)),
    ]
    assert to_multiset(
        merge_adjacent_intervals(spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"])
    ) == Counter([(1, None, day(1), day(4)), *rows[2:]])


@pytest.mark.parametrize("greatest", [False, True])
def test_resolve_overlaps_by_rank(spark, many_tasks, greatest):
    rows = random_intervals(3, count=400)
    candidates = defaultdict(list)
    for key, value, start, end in rows:
        for dt in days_between(start, end):
            candidates[dt, key].append(value)
    pick = max if greatest else min
    timeline = resolve_overlaps_by_rank(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"], ["value"], greatest
    )
    assert to_multiset(DateRange().expand(timeline)) == Counter(
        (*group, pick(values)) for group, values in candidates.items()
    )
    assert to_multiset(merge_adjacent_intervals(timeline, ["key"])) == to_multiset(
        timeline
    )


def test_resolve_overlaps_by_rank_across_unix_epoch(spark):
    rows = [
        (1, 2, date(1900, 1, 1), date(2099, 1, 1)),
        (1, 1, date(1969, 1, 1), date(1969, 12, 31)),
    ]
    assert to_multiset(
        resolve_overlaps_by_rank(
            spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"], ["value"]
        )
    ) == Counter(
        [
            (1, 2, date(1900, 1, 1), date(1969, 1, 1)),
            rows[1],
            (1, 2, date(1969, 12, 31), date(2099, 1, 1)),
        ]
    )


@pytest.fixture
def versions(spark):
    """Return an SCD2 timeline with gaps and a mapping of (key, date) to the effective version."""
    change_log = spark.createDataFrame(
        random_intervals(4, count=40, keys=(1, 2)), INTERVAL_SCHEMA
    )
    timeline = build_scd2_timeline(change_log, ["key"], "value").withColumnRenamed(
        "value", "version"
    )
    return timeline, {
        (key, dt): version
        for key, version, *bounds in timeline.collect()
        for dt in days_between(*bounds)
    }


def test_overlap_join(spark, versions):
    timeline, version_lookup = versions
    rows = random_intervals(5)
    expected = [
        (dt, key, value, version_lookup.get((key, dt)))
        for key, value, *bounds in rows
        for dt in covered(*bounds)
    ]
    intervals = DATE_RANGE.clip(spark.createDataFrame(rows, INTERVAL_SCHEMA))
    inner_joined = overlap_join(
        intervals, DATE_RANGE.clip(timeline), ["key"], DATE_RANGE
    )
    left_joined = overlap_join(
        intervals,
        fill_gaps(timeline, ["key"], DATE_RANGE),
        ["key"],
        DATE_RANGE,
        how="left",
    )
    assert to_multiset(DATE_RANGE.expand(inner_joined)) == Counter(
        row for row in expected if row[3] is not None
    )
    assert to_multiset(DATE_RANGE.expand(left_joined)) == Counter(expected)


def test_overlap_join_without_keys_spans_multiple_partitions(
    spark, many_tasks, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    intervals = DateRange(day(0), day(9)).throughout(spark.range(1000))
    timeline = spark.createDataFrame(
        [(day(1), day(3)), (day(8), day(20))], "valid_from date, valid_to date"
    )
    joined = overlap_join(intervals, timeline, [], DATE_RANGE)
    overlaps = [(day(1), day(3)), (day(8), day(10))]
    assert to_multiset(joined) == Counter(
        (row_id, *bounds) for row_id in range(1000) for bounds in overlaps
    )
    assert max(to_multiset(joined.selectExpr("spark_partition_id()")).values()) < 1000


@pytest.mark.parametrize("pick", [min, max])
def test_resolve_overlaps_by_rank_with_hot_key(spark, pick):
    rows = random_intervals(8, count=3000, keys=(1,))
    values_by_date = defaultdict(list)
    for _, value, *bounds in rows:
        for dt in covered(*bounds):
            values_by_date[dt].append(value)
    resolved = resolve_overlaps_by_rank(
        DATE_RANGE.clip(spark.createDataFrame(rows, INTERVAL_SCHEMA)),
        ["key"],
        ["value"],
        greatest=pick is max,
    )
    assert to_multiset(DATE_RANGE.expand(resolved)) == Counter(
        (dt, 1, pick(values)) for dt, values in values_by_date.items()
    )


def test_as_of_join_is_correct_outside_expected_date_range(spark, versions):
    timeline, version_lookup = versions
    rows = [(key, start) for key, _, start, _ in random_intervals(6)] + [(1, None)]
    events = spark.createDataFrame(rows, "key int, at date")
    joined = as_of_join(events, timeline, ["key"], "at", DateRange(day(0), day(600)))
    assert to_multiset(joined) == Counter(
        (*row, version_lookup.get(row)) for row in rows
    )


def test_count_ahead(spark, many_tasks):
    rng = Random(7)
    rows = [
        (key, value // 3, start, end)
        for key, value, start, end in random_intervals(7, count=300)
    ]
    boundary_dates = [
        DATE_RANGE.first,
        DATE_RANGE.last,
        *(
            dt
            for row in rows
            for dt in row[2:]
            if DATE_RANGE.first <= dt <= DATE_RANGE.last
        ),
    ]
    probes = list(
        {
            (rng.choice([1, 2, 4]), rng.randrange(100), rng.choice(boundary_dates))
            for _ in range(300)
        }
    )
    counts = count_ahead(
        spark.createDataFrame(probes, "key int, value int, at date"),
        spark.createDataFrame(rows, INTERVAL_SCHEMA),
        ["key"],
        "value",
        "at",
        DATE_RANGE,
        "ahead",
    )
    assert to_multiset(counts) == Counter(
        (
            key,
            rank,
            as_of,
            sum(
                row[0] == key and row[1] < rank and row[2] <= as_of < row[3]
                for row in rows
            ),
        )
        for key, rank, as_of in probes
    )


def test_ages_and_bands_change_on_correct_date(spark):
    birthdates = [None, date(2016, 2, 29), date(2019, 8, 31), day(3), day(2000)]
    intervals = DATE_RANGE.throughout(
        spark.createDataFrame(
            [(birthdate,) for birthdate in birthdates], "birthdate date"
        )
    )
    ranges = [(9, 0, 18), (2, 6, 12), (5, 30, None)]

    def age_in_months(birthdate, dt):
        if birthdate and birthdate <= dt:
            return (
                12 * (dt.year - birthdate.year)
                + dt.month
                - birthdate.month
                - (dt.day < birthdate.day)
            )

    def find_band(age):
        matching = (
            band_id
            for band_id, low, high in ranges
            if age is not None and low <= age < (high or age + 1)
        )
        return min(matching, default=None)

    ages = [
        (dt, birthdate, age_in_months(birthdate, dt))
        for birthdate in birthdates
        for dt in covered(day(-300), day(1001))
    ]
    expected_years = Counter(
        (dt, birthdate, None if age is None else age // 12)
        for dt, birthdate, age in ages
    )
    assert to_multiset(DATE_RANGE.expand(split_by_age(intervals))) == expected_years
    assert to_multiset(
        DATE_RANGE.expand(split_by_age(intervals, months_per_step=1))
    ) == Counter(ages)
    expected_bands = Counter(
        (dt, birthdate, find_band(age)) for dt, birthdate, age in ages
    )
    ranges_df = spark.createDataFrame(ranges, "band long, from_month int, to_month int")
    assert (
        to_multiset(DATE_RANGE.expand(AgeBands.from_ranges(ranges_df).split(intervals)))
        == expected_bands
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, [None] * 4), (5000, [0, 98, 4999, None])]
)
def test_age_bands_support_any_number_of_ranges(spark, count, expected):
    ranges = spark.range(count).selectExpr(
        "id AS band", "int(id) AS from_month", "int(id + 3) AS to_month"
    )
    ages = spark.sql("SELECT explode(array(0, 100, 5001, 5002)) AS months")
    assert [
        row[0]
        for row in ages.select(AgeBands.from_ranges(ranges).of(ages.months)).collect()
    ] == expected
