"""Test the diff of daily counts reported by a restatement."""

from collections import Counter
from random import Random

from cubbyhouse.jobs.restate import _diff_daily_counts
from cubbyhouse.report.facts import ATTENDANCE_BY_AGE
from tests.support import to_multiset, day, get_query_plan


def test_diff_compares_by_month_and_returns_only_changed_days(spark):
    rng = Random(1)
    keys = [
        (day(offset), unit, None, age)
        for offset in range(-160, 40)
        for unit in (1, None)
        for age in (2, None)
    ]
    old_counts, new_counts = (
        {key: rng.choice([1, 1, 2]) for key in keys if rng.random() < 0.8}
        for _ in range(2)
    )
    old_df, new_df = (
        spark.createDataFrame(
            [(key[0], count, *key[1:]) for key, count in counts.items()],
            ATTENDANCE_BY_AGE.schema,
        )
        for counts in (old_counts, new_counts)
    )
    diff_df = _diff_daily_counts(old_df, new_df)
    assert (
        not get_query_plan(diff_df)
        .rpartition("Exchange hashpartitioning(")[2]
        .startswith("date")
    )
    changed_keys = [key for key in keys if old_counts.get(key) != new_counts.get(key)]
    assert to_multiset(diff_df) == Counter(
        (*key, old_counts.get(key, 0), new_counts.get(key, 0)) for key in changed_keys
    )
