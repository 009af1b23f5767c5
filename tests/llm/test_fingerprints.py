import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from cubbyhouse.llm import fingerprints
from cubbyhouse.llm.batches import hash_substrings
from cubbyhouse.llm.fingerprints import (
    WINDOW_BYTES,
    entropy_classes,
    compute_entropy_histogram,
    similarity_digest,
    digest_similarity,
)
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset


def reference_digest(text: str | None, histogram: list[int]) -> bytes:
    """Compute a digest naively: select features by sliding-window vote, then set each Bloom filter bit."""
    if not text:
        return b""
    data = text.encode().ljust(WINDOW_BYTES, b"\xff")
    classes = enumerate(entropy_classes(np.frombuffer(data, np.uint8)).tolist())
    ranked = [
        (
            (entropy < fingerprints.LOW_ENTROPY_THRESHOLD, histogram[entropy], entropy),
            start,
        )
        for start, entropy in classes
    ]
    votes = Counter(
        min(ranked[max(offset, 0) : offset + WINDOW_BYTES])[1]
        for offset in range(1 - WINDOW_BYTES, len(ranked))
    )
    features = sorted(
        start for start, count in votes.items() if count >= fingerprints.MIN_VOTES
    )
    digest = bytearray(256 * math.ceil(len(features) / 160))
    for index, feature_hash in enumerate(
        hash_substrings(data, np.array(features), WINDOW_BYTES).tolist()
    ):
        for bit in (feature_hash >> 11 * part & 2047 for part in range(5)):
            digest[index // 160 * 256 + bit // 8] |= 128 >> bit % 8
    return bytes(digest)


def reference_similarity(left: bytes, right: bytes) -> float:
    """Compute similarity naively: compare each Bloom filter, as a set of bits, with every filter of the other digest."""
    if left == right or not left or not right:
        return float(left == right)

    def parse_filters(digest: bytes) -> list[set[int]]:
        bitmasks = [
            int.from_bytes(digest[offset : offset + 256])
            for offset in range(0, len(digest), 256)
        ]
        return [
            {bit for bit in range(2048) if bitmask >> bit & 1} for bitmask in bitmasks
        ]

    def estimate_overlap(bits: set[int], other_bits: set[int]) -> float:
        expected = len(bits) * len(other_bits) / 2048
        unset_ratio = 1 - len(bits) / 2048
        other_unset_ratio = 1 - len(other_bits) / 2048
        excess = len(bits & other_bits) - expected
        stddev = math.sqrt(expected * unset_ratio * other_unset_ratio + 1)
        return (
            excess / other_unset_ratio
            if excess >= fingerprints.SIGNIFICANCE * stddev
            else 0
        )

    filter_lists = parse_filters(left), parse_filters(right)
    best_overlaps = [
        max(estimate_overlap(bits, other_bits) for other_bits in candidates)
        for filters, candidates in (filter_lists, filter_lists[::-1])
        for bits in filters
    ]
    return min(
        1,
        sum(best_overlaps)
        / sum(len(bits) for filters in filter_lists for bits in filters),
    )


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    histogram = compute_entropy_histogram(
        make_documents_df(spark, [(1, prose(9, 20_000))])
    )
    digests = [
        similarity_digest(pairs_df[name], histogram) for name in pairs_df.columns
    ]
    return [row[0] for row in pairs_df.select(digest_similarity(*digests)).collect()]


def test_rolling_entropy_matches_per_window_entropy():
    data = prose(1).encode() + bytes(100) + bytes(range(200))
    windows = [
        Counter(data[start : start + WINDOW_BYTES]).values()
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]
    expected = [
        -1000
        * sum(
            n / WINDOW_BYTES * math.log(n / WINDOW_BYTES, WINDOW_BYTES) for n in counts
        )
        for counts in windows
    ]
    assert entropy_classes(np.frombuffer(data, np.uint8)) + 0.5 == pytest.approx(
        expected, abs=0.501
    )


def test_digests_match_reference_regardless_of_adjacent_rows(spark):
    rows = add_edge_cases(
        assign_doc_ids(
            [prose(1, 40_000), "x" * 63, "y" * 64, "z" * 3000, *map(prose, range(20))]
        )
    )
    docs = add_clashing_columns(make_documents_df(spark, rows))
    histogram = compute_entropy_histogram(docs)
    byte_arrays = [
        np.frombuffer(text.encode(), np.uint8)
        for _, text in rows
        if len((text or "").encode()) >= WINDOW_BYTES
    ]
    assert +Counter(dict(enumerate(histogram))) == Counter(
        np.concatenate([*map(entropy_classes, byte_arrays)])
    )
    expected = Counter(
        (doc_id, reference_digest(text, histogram)) for doc_id, text in rows
    )
    assert (
        to_multiset(docs.select("doc_id", similarity_digest(col("text"), histogram)))
        == expected
    )


@pytest.mark.parametrize("words", [300, 20_000])
def test_similarity_approximates_overlap_ratio(spark, words):
    text = prose(1, words)
    other_text = prose(2, words)
    overlap_ratios = [1.0, 0.8, 0.5, 0.0]
    variants = [
        text[: int(ratio * len(text))] + other_text[: int((1 - ratio) * len(text))]
        for ratio in overlap_ratios
    ]
    actual = compute_similarities(
        spark,
        [(text, variant) for variant in variants]
        + [(variant, text) for variant in variants],
    )
    assert actual[:4] == pytest.approx(overlap_ratios, abs=0.15)
    assert actual[:4] == pytest.approx(actual[4:])
    assert actual[0] == 1 and actual[3] < 0.02


def test_similarity_matches_reference(spark):
    long_text = prose(1, 5000)
    texts = [
        None,
        "word",
        prose(2),
        prose(2) + prose(3),
        long_text,
        long_text[9000:] + prose(4, 2000),
        long_text[:2000] * 9,
    ]
    histogram = compute_entropy_histogram(
        make_documents_df(spark, [(1, prose(9, 20_000))])
    )
    digests = [reference_digest(text, histogram) for text in texts]
    expected = [reference_similarity(*pair) for pair in product(digests, repeat=2)]
    assert compute_similarities(spark, list(product(texts, repeat=2))) == pytest.approx(
        expected, abs=1e-12
    )
    assert sum(0.05 < value < 0.95 for value in expected) >= 4


def test_reordered_text_has_high_similarity(spark):
    first, second = prose(1, 400), prose(2, 400)
    assert compute_similarities(spark, [(first + second, second + first)])[0] > 0.85


def test_empty_and_short_texts_are_similar_only_when_equal(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", "word"),
        ("word", "ward"),
        ("word", prose(1, 9000)),
    ]
    assert compute_similarities(spark, pairs) == [1, 0, 1, 0, 0]


def test_empty_input_returns_no_digests(spark):
    docs = make_documents_df(spark, [])
    assert (
        docs.select(
            similarity_digest(col("text"), compute_entropy_histogram(docs))
        ).collect()
        == []
    )
