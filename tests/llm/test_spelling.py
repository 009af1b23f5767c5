"""Tests for spelling variant grouping. All words and typos are synthetic."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.queries import spelling_variants
from cubbyhouse.llm.spelling import (
    _BLOCKING_KEY,
    TilingConfig,
    _assign_candidate_groups,
    _find_single_edit_pairs,
    group_variants,
    extract_words,
)
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


def tokenize(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force(
    word_counts: Counter, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> Counter:
    """Group spelling variants by enumerating every single-character edit of every eligible word."""
    counts = {
        word: count
        for word, count in word_counts.items()
        if len(word) >= min_length and count >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    parents = {}
    for word in counts:
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbours[word] = counts.keys() & (
            word[:position] + letter + word[position + n_deleted :]
            for position, letter, n_deleted in edits
        )
        neighbours[word].remove(word)
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= ratio * counts[word]
            else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return Counter(
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word in counts
    )


def occurrences(spark, counts: dict):
    return spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) AS word"
    )


def test_variants_link_to_ten_times_more_frequent_word_and_resolve_to_root(spark):
    counts = dict(
        morning=200,
        mornings=20,
        mornungs=2,
        warning=19,
        warming=2,
        lantern=20,
        lanterz=20,
        lanterq=2,
    )
    result_df = group_variants(
        occurrences(spark, counts | {"mornin": 50, "morninx": 1, None: 5})
    )
    assert sorted(result_df.collect()) == [
        ("lantern", None, "lantern", 20, 2, None),
        ("lanterq", "lantern", "lantern", 2, 2, 20),
        ("lanterz", None, "lanterz", 20, 2, None),
        ("morning", None, "morning", 200, 1, None),
        ("mornings", "morning", "morning", 20, 2, 200),
        ("mornungs", "mornings", "morning", 2, 1, 20),
        ("warming", None, "warming", 2, 1, None),
        ("warning", None, "warning", 19, 1, None),
    ]


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block=3, windows=2, group_cells=0)]
)
def test_dense_vocabulary_matches_brute_force_for_any_tiling(spark, many_tasks, tiling):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aab\x00\U0001f9f8", k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    counts = Counter({word: rng.choice([1, 1, 2, 3, 9, 30]) for word in words})
    result_df = group_variants(
        occurrences(spark, counts), min_length=1, min_count=1, ratio=3, tiling=tiling
    )
    assert to_multiset(result_df) == brute_force(counts, 1, 1, 3)


def test_words_with_common_prefix_are_split_into_bounded_groups(spark):
    words_df = spark.range(4096).selectExpr(
        "concat(repeat('a', 30), lpad(hex(id), 3, '0')) AS word", "1L AS n"
    )
    group_sizes_df = (
        _assign_candidate_groups(words_df, TilingConfig())
        .groupBy(*_BLOCKING_KEY)
        .count()
    )
    assert (
        group_sizes_df.selectExpr("max(count * longer)").first()[0]
        <= TilingConfig().group_cells
    )


def test_edge_cases_match_brute_force(spark):
    accented_text = (
        "ÉcoleÉCOLE écoleécole ÉcoleÉcole ÉcoleÉcole×2 écoleécole ÉcoleÉcole×"
    )
    rows = add_edge_cases(
        assign_doc_ids(
            [prose(1, 30_000), accented_text, *[prose(seed) for seed in (2, 2)]]
        )
    )
    result_df = group_variants(
        extract_words(add_clashing_columns(make_documents_df(spark, rows)))
    )
    assert to_multiset(result_df) == brute_force(
        Counter(word for _, text in rows for word in tokenize(text))
    )


def test_very_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 100_000
    typo = long_word[:123_456] + long_word[123_457:]
    two_edit_word = "x" + long_word[1:-1] + "x"
    result_df = group_variants(
        extract_words(
            make_documents_df(
                spark,
                assign_doc_ids([f"{long_word} " * 20, f"{typo} {two_edit_word} " * 2]),
            )
        )
    )
    expected = [
        (long_word, None, long_word, 20, 1, None),
        (typo, long_word, long_word, 2, 1, 20),
        (two_edit_word, None, two_edit_word, 2, 0, None),
    ]
    assert to_multiset(result_df) == Counter(expected)


def test_peak_memory_for_very_long_words_is_bounded_by_input_size():
    long_word = "ab" * 500_000
    words = [long_word, long_word[:777] + long_word[778:]]
    tracemalloc.start()
    try:
        edits = [
            edit
            for batch in _find_single_edit_pairs(
                words, np.zeros(2), len(long_word), TilingConfig().block
            )
            for edit in zip(*batch)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert edits == [(0, 1, 777)]
    assert peak_bytes < 30 * sum(map(len, words))


def test_sample_variants_match_brute_force(spark, sample_source):
    word_counts = Counter(
        word
        for row in read_table(spark, sample_source).collect()
        for word in tokenize(row.text)
    )
    assert to_multiset(spelling_variants(spark, sample_source)) == brute_force(
        word_counts
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(make_documents_df(spark, []))).collect() == []
