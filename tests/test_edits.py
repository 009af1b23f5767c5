"""Tests for finding edges between strings at edit distance one. All names are fictitious."""

from cubbyhouse.operators.edits import (
    _filter_by_shared_prefix_or_suffix,
    find_single_edit_edges,
)
from tests.support import to_multiset


def test_prefilter_drops_strings_without_candidate_matches(spark):
    records = [
        (1, "ива лесная"),
        (1, "иа лесная"),
        (1, "ива леснай"),
        (1, "дуб полевой"),
        (2, "ива лесная"),
    ]
    df = spark.createDataFrame(
        [(node, *record) for node, record in enumerate(records)],
        "node int, born int, name string",
    )
    assert sorted(
        row.node
        for row in _filter_by_shared_prefix_or_suffix(
            df, "node", "name", ["born"]
        ).collect()
    ) == [0, 1, 2]


def test_single_edit_is_detected_at_every_position_and_length(spark):
    texts = ["а😀вгдежз"[:length] for length in range(1, 9)]
    pairs = [
        (text, text[:pos] + "я" + text[pos + num_replaced :])
        for text in texts
        for pos in range(len(text) + 1)
        for num_replaced in (0, 1)
    ]
    nodes = [
        (2 * pair_id + side, pair_id, text)
        for pair_id, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    edges_df = find_single_edit_edges(
        spark.createDataFrame(nodes, "node int, pair int, text string"),
        "node",
        "text",
        ["pair"],
    )
    assert sorted(map(sorted, to_multiset(edges_df))) == [
        [2 * pair_id, 2 * pair_id + 1] for pair_id in range(len(pairs))
    ]
