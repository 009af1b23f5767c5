import hashlib
import os
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.queries import repeated_bytes
from cubbyhouse.llm.repeats import remove_duplicate_substrings
from cubbyhouse.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


def brute_force(rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                keep_mask[start : start + length] = [False] * length
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        results[
            doc_id,
            len(text),
            tuple((run[0], run[-1] + 1) for run in removed_runs),
            bytes(compress(text, keep_mask)),
        ] += 1
    return results


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=200)
    | st.lists(st.sampled_from([b"\x00", b"ab", b"a" * 40, b"\xff"])).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:] for start in suffix_array]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), 60)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, 60).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from([b"\x00\x00", b"\x00a", b"a\x00", b"aa", b"\xffa"])),
        min_size=1,
    )
)
def test_merged_runs_are_sorted_and_counted(window_sets):
    record_dtype = [("window", "S2"), ("copies", "i8")]
    merged = merge_sorted_runs(
        np.array([(window, 1) for window in sorted(run)], record_dtype)
        for run in window_sets
    )
    expected = sorted(Counter(window for run in window_sets for window in run).items())
    assert merged.tolist() == np.array(expected, record_dtype).tolist()


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 1 << 19), (200, 1200), (21, 200), (8, 4000)]
)
def test_removal_matches_brute_force_for_any_shard_size(
    spark, many_tasks, length, shard_bytes
):
    rng, shared_text = random.Random(1), prose(0, 90)
    texts = [
        *(
            prose(seed, 15) + shared_text[rng.randrange(60) : rng.randrange(180, 420)]
            for seed in range(1, 40)
        ),
        *("".join(rng.choices("ab\x00é", k=300)) for _ in range(3)),
        *[
            "a" * length,
            "b" * (length + 1),
            "cd" * length,
            "e" * (length - 1),
            "e" * (length - 1),
        ],
        prose(50, 60) + prose(51, 10) + prose(50, 60),
        # Concatenated, the first two would match the third, but matches must not cross document boundaries.
        *[prose(52)[:100], prose(52)[100:260], prose(52)],
    ]
    rows = add_edge_cases(assign_doc_ids(texts))
    result_df = remove_duplicate_substrings(
        add_clashing_columns(make_documents_df(spark, rows)), length, shard_bytes
    )
    assert collect_results(result_df) == brute_force(rows, length)


def test_match_one_byte_below_min_length_is_kept(spark):
    passage = prose(1)[:200]
    rows = assign_doc_ids([f"<{passage}>", f"[{passage}]", f"({passage[:199]})"])
    actual = {
        row.doc_id: bytes(row.kept)
        for row in remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    }
    assert actual == {0: b"<>", 1: b"[]", 2: rows[2][1].encode()}


def test_very_long_texts_are_not_truncated(spark):
    long_text = prose(1, 50_000)
    rows = assign_doc_ids(
        [
            long_text,
            long_text[130_900:131_300] + prose(2) + long_text[-250:],
            "z" * 140_000,
        ]
    )
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == brute_force(rows, 200)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_nothing_is_removed_when_no_text_reaches_min_length(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == brute_force(rows, 200)


def test_sample_report_matches_brute_force(spark, sample_source):
    expected = brute_force(
        read_table(spark, sample_source).select("doc_id", "text").collect(), 200
    )
    assert to_multiset(repeated_bytes(spark, sample_source)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    )
