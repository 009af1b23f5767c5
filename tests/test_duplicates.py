"""Tests for duplicate registration detection. All names are fictitious."""

from collections import Counter
from datetime import date, datetime
from itertools import combinations
from random import Random

from cubbyhouse.analysis.duplicates import (
    duplicate_children,
    find_duplicate_registrations,
)
from cubbyhouse.definitions import build_definition_sql
from cubbyhouse.sources.feeds import read_feed
from tests.support import assert_matches_sql, to_multiset
from tests.village import on


def is_within_one_edit(left: str, right: str) -> bool:
    prefix_len = next(
        (i for i, chars in enumerate(zip(left, right)) if chars[0] != chars[1]),
        min(len(left), len(right)),
    )
    return (
        left[prefix_len + 1 :] in (right[prefix_len:], right[prefix_len + 1 :])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def test_duplicate_clusters_match_brute_force_comparison(spark, make_source):
    rng = Random(1)
    birthdates = [None, date(1900, 1, 1), date(2016, 2, 29)]
    names = [None, "я" * 3000, "я" * 2999] + [
        "".join(rng.choices("аАб \xa0😀", k=k % 9)) for k in range(200)
    ]
    children = [
        dict(child_id=n, birthdate=rng.choice(birthdates), full_name=name)
        for n, name in enumerate(names)
    ]
    children[1]["birthdate"] = children[2]["birthdate"] = date(2020, 1, 1)
    normalized_names, cluster_ids = [
        " ".join((name or "").lower().split()) for name in names
    ], list(range(len(names)))
    for i, j in combinations(range(len(names)), 2):
        same_birthdate = (
            children[i]["birthdate"]
            and children[i]["birthdate"] == children[j]["birthdate"]
        )
        if (
            same_birthdate
            and normalized_names[i]
            and normalized_names[j]
            and is_within_one_edit(normalized_names[i], normalized_names[j])
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]

    source = make_source(children=children)
    result_df = duplicate_children(spark, source)
    assert to_multiset(result_df) == Counter(
        (n, min_id, children[n]["birthdate"])
        for n, min_id in enumerate(cluster_ids)
        if min_id < n
    )
    assert_matches_sql(result_df, source, build_definition_sql("duplicate_children"))


def test_transitive_typo_matches_resolve_to_earliest_registration(
    spark, village_source
):
    birthdate = date(2017, 1, 1)
    names = ["Ива Лес", " ИВА\xa0 лес", "Иа Лес", "Иа Лис", "Ива Луг", " "]
    rows = [
        (application_id, datetime(2021, 1, 9 - application_id), birthdate, name)
        for application_id, name in enumerate(names, 1)
    ]
    schema = "application_id long, created_at timestamp_ntz, birthdate date, full_name string"
    statuses_df = read_feed(spark, village_source, "application_statuses")
    result_df = find_duplicate_registrations(
        spark.createDataFrame(rows, schema), statuses_df, on("05-01")
    )
    assert sorted(result_df.collect()) == [
        *[(application_id, 4, 4, 3) for application_id in (1, 2, 3, 4)],
        (5, 5, 1, 1),
        (6, 6, 1, 0),
    ]
