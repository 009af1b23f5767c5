"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 64-byte window of a text is ranked by the rarity of its entropy class. Windows that are the
rarest in enough neighborhoods are selected as features and inserted, in text order, into a chain of
small Bloom filters. Similarity measures how many more bits the filters share than expected by chance.

Building the entropy histogram takes one pass over the corpus. Digests are then computed and compared
row by row, without a shuffle. The digest of a long text is about 3% of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cubbyhouse.llm.batches import (
    CHUNK_BYTES,
    Batches,
    compute_offsets,
    hash_substrings,
    make_batch_udf,
    make_row_udf,
    chunk_by_size,
    find_runs,
    sliding_min,
    values,
)
from cubbyhouse.llm.documents import text_or_empty

WINDOW_BYTES = 64
# A window is a feature if it is the rarest in at least this many neighborhoods of WINDOW_BYTES windows.
MIN_VOTES = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# A filter overlap must be at least this many standard deviations above chance to count.
SIGNIFICANCE = 4

# Entropy is quantized to thousandths of a window's maximum possible entropy.
ENTROPY_CLASSES = 1001
# Classes below this threshold are separator lines, padding and other uninformative runs.
LOW_ENTROPY_THRESHOLD = 250

_FIXED_POINT_SCALE = 1 << 16
_COUNT_LOG_COUNT = np.rint(
    [
        count * np.log2(max(count, 1)) * _FIXED_POINT_SCALE
        for count in range(WINDOW_BYTES + 1)
    ]
).astype(np.int32)
_COUNT_LOG_COUNT_DELTA = np.diff(_COUNT_LOG_COUNT)


def compute_entropy_histogram(docs: DataFrame) -> list[int]:
    """Count the windows in each entropy class across all documents."""

    def count_windows(batches: Batches) -> Batches:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for texts in chunk_by_size(values(batch["text"])):
                counts += np.bincount(
                    _compute_entropy_classes(b"".join(texts), compute_offsets(texts)),
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    partition_counts = texts.mapInArrow(count_windows, "entropy long, windows long")
    totals = dict(partition_counts.groupBy("entropy").sum("windows").collect())
    return [totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)]


def similarity_digest(text: Column, histogram: Sequence[int]) -> Column:
    """Compute the binary similarity digest of a text, using 256 bytes per 160 features.

    Digests are only comparable if built with the same histogram from ``compute_entropy_histogram``,
    so save it for future texts. Null or empty texts have an empty digest, and a text shorter than one
    window is a single feature. Long texts are not truncated, and identical texts have identical digests.
    """
    if len(histogram) != ENTROPY_CLASSES:
        raise ValueError(f"the histogram needs {ENTROPY_CLASSES} entries")
    classes_by_rarity = np.lexsort(
        (histogram, np.arange(ENTROPY_CLASSES) < LOW_ENTROPY_THRESHOLD)
    )
    ranks = np.append(np.argsort(classes_by_rarity), ENTROPY_CLASSES).astype(np.int32)

    def compute_digests(texts: list[bytes]) -> list[bytes]:
        padded = [text.ljust(WINDOW_BYTES, b"\xff") if text else text for text in texts]
        data = b"".join(padded)
        text_offsets = compute_offsets(padded)
        if not data:
            return texts
        features = _select_features(_compute_entropy_classes(data, text_offsets), ranks)
        return _build_bloom_filters(
            hash_substrings(data, features, WINDOW_BYTES),
            np.searchsorted(features, text_offsets),
        )

    return make_batch_udf(compute_digests, "binary")(
        coalesce(text, lit("")).cast("binary")
    )


def digest_similarity(one: Column, other: Column) -> Column:
    """Score the similarity of two digests from 0 to 1, roughly the fraction of features they share.

    The score is symmetric. Identical digests score 1, even if empty. Null is treated as an empty digest.
    """
    return make_row_udf(_likeness, "double")(one, other)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy class with a rolling update from the outgoing and incoming bytes."""
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_equal
        matches_behind[distance:] += is_equal
    deltas = _COUNT_LOG_COUNT_DELTA.take(
        matches_behind[WINDOW_BYTES:]
    ) - _COUNT_LOG_COUNT_DELTA.take(matches_ahead[:-WINDOW_BYTES])
    initial_sum = _COUNT_LOG_COUNT[np.bincount(data[:WINDOW_BYTES])].sum()
    max_sum = int(_COUNT_LOG_COUNT[WINDOW_BYTES])
    return (
        (max_sum - np.cumsum(np.insert(deltas, 0, initial_sum)))
        * (ENTROPY_CLASSES - 1)
        // max_sum
    )


def _compute_entropy_classes(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Compute the entropy class of the window *ending* at each byte of the concatenated texts, plus a trailing margin.

    Windows that cross a text boundary get the sentinel class ``ENTROPY_CLASSES``. No neighborhood can
    span a full run of sentinels, so a text's features are independent of adjacent texts.
    """
    margin = WINDOW_BYTES - 1
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.empty(len(data) + margin, np.int16)
    for start in range(0, len(data) - margin, CHUNK_BYTES):
        chunk_classes = entropy_classes(
            byte_values[start : start + CHUNK_BYTES + margin]
        )
        classes[start + margin : start + margin + len(chunk_classes)] = chunk_classes
    classes[text_offsets[:, None] + np.arange(margin)] = ENTROPY_CLASSES
    return classes


def _select_features(classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return start offsets of windows that are rarest in at least ``MIN_VOTES`` neighborhoods. Ties go to the leftmost."""
    margin = WINDOW_BYTES - 1
    position_bits = CHUNK_BYTES.bit_length()
    votes = np.zeros(len(classes), np.uint8)
    for start in range(0, len(classes) - margin, CHUNK_BYTES):
        chunk_ranks = ranks.take(classes[start : start + CHUNK_BYTES + margin])
        rarest = sliding_min(
            chunk_ranks << position_bits | np.arange(len(chunk_ranks), dtype=np.int32),
            WINDOW_BYTES,
        )
        run_starts, run_ends = find_runs(rarest)
        votes[start + rarest[run_starts] % (1 << position_bits)] += (
            run_ends - run_starts
        ).astype(np.uint8)
    return np.flatnonzero(votes[margin:] >= MIN_VOTES)


def _build_bloom_filters(
    hashes: np.ndarray, feature_offsets: np.ndarray
) -> list[bytes]:
    """Build one Bloom filter chain per text. ``feature_offsets`` delimits each text's slice of ``hashes``."""
    feature_counts = np.diff(feature_offsets)
    chain_offsets = np.insert(
        np.cumsum(-(-feature_counts // FEATURES_PER_FILTER)), 0, 0
    )
    index_in_text = np.arange(len(hashes)) - np.repeat(
        feature_offsets[:-1], feature_counts
    )
    filter_indices = (
        np.repeat(chain_offsets[:-1], feature_counts)
        + index_in_text // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [
        filters[start:end].tobytes()
        for start, end in zip(chain_offsets, chain_offsets[1:])
    ]


def _likeness(one: bytes | None, other: bytes | None) -> float:
    """Score each Bloom filter against its best match in the other digest, weighted by its number of set bits."""
    if (one or b"") == (other or b""):
        return 1.0
    if not one or not other:
        return 0.0
    short_chain, long_chain = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in sorted((one, other), key=len)
    )
    short_bits, long_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (short_chain, long_chain)
    )
    long_unset_ratio = 1 - long_bits / FILTER_BITS
    short_matched = 0.0
    long_matched = np.zeros(len(long_chain))
    for bloom_filter, set_bits in zip(short_chain, short_bits):
        unset_ratio = 1 - set_bits / FILTER_BITS
        expected_overlap = set_bits * long_bits / FILTER_BITS
        excess = (
            np.bitwise_count(bloom_filter & long_chain).sum(axis=1) - expected_overlap
        )
        excess[
            excess
            < SIGNIFICANCE
            * np.sqrt(expected_overlap * unset_ratio * long_unset_ratio + 1)
        ] = 0
        short_matched += (excess / long_unset_ratio).max()
        long_matched = np.maximum(long_matched, excess / unset_ratio)
    return min(
        1.0,
        float(
            (short_matched + long_matched.sum()) / (short_bits.sum() + long_bits.sum())
        ),
    )
