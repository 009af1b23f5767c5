"""Group rare spelling variants under frequent words at edit distance 1.

Two distinct words differ by one code point insertion, deletion or substitution if and only if their
common prefix and suffix lengths sum to at least the longer length minus one. The check is vectorized:
words are rows of padded code point matrices, and each *tile* compares one block of rows with another.

Blocking limits the work to tiles that can contain a match. Word positions are split into *windows*,
and two words whose edit falls in a window are identical outside it. Words that match outside a window
form a candidate *group*. Oversized groups have their window split recursively, down to a single
position, where the alphabet bounds the group size. Each pair is counted only in the window containing
its first differing position, so none is missed or double-counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
)

from cubbyhouse.llm.batches import Batches
from cubbyhouse.llm.documents import text_or_empty
from cubbyhouse.operators.graphs import find_roots
from cubbyhouse.operators.relational import join_null_safe, coalesce_zero, union_by_name
from cubbyhouse.sources.scratch import materialize

LETTERS = r"A-Za-z\u00c0-\u00ff"
# Pads the last position of shorter words. It is outside the Unicode range, so it matches no character.
PAD_CODE_POINT = 0x110000
# Approximate number of code point comparisons per batch of tiles.
CELLS_PER_BATCH = 1 << 21

# Groups words of length ``longer`` or ``longer - 1`` that match ``outside`` the window [first, end).
_BLOCKING_KEY = ["longer", "first", "end", "outside"]


@dataclass(frozen=True)
class TilingConfig:
    """Tuning parameters for partitioning the comparisons. They do not affect results."""

    # Number of words per side of a tile. Very long words use smaller tiles.
    block: int = 16
    # Number of sub-windows each window is split into.
    windows: int = 3
    # A group larger than one block is split further if it has more code points than this.
    group_cells: int = 1 << 14


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no words. Long texts and words are not truncated, and duplicate rows
    are processed separately. Other columns are ignored, and empty input returns no rows.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    is_ascii = length("run") == octet_length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to a canonical form.

    Returns one row per word. ``n`` is its frequency and ``n_near`` its number of neighbors at edit
    distance 1. ``form`` is the most frequent neighbor, with ties broken by code point order, provided
    its frequency ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the
    result of following ``form`` transitively. Null words and other columns are ignored, and empty
    input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be over 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    words = materialize(
        counts.filter((length("word") >= max(min_length, 1)) & (col("n") >= min_count))
    )
    meets_ratio = col("nearest_n") >= ratio * col("n")
    word_forms = words.join(find_edit_neighbors(words, tiling), "word", "left").select(
        "word",
        when(meets_ratio, col("nearest")).alias("form"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        when(meets_ratio, col("nearest_n")).alias("form_n"),
    )
    word_forms = materialize(word_forms)
    roots = find_roots(
        word_forms.selectExpr("word AS node", "coalesce(form, word) AS parent")
    ).toDF("word", "root")
    return word_forms.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_edit_neighbors(
    words: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Given distinct ``(word, n)`` rows, return the words that have neighbors at edit distance 1.

    ``n_near`` is the neighbor count, ``nearest`` the most frequent neighbor and ``nearest_n`` its
    frequency. Word pairs are aggregated within each task, so the full set of pairs is never shuffled.
    """
    if tiling.block < 1 or tiling.windows < 2:
        raise ValueError(
            "a tiling needs blocks of at least one word and at least two windows"
        )
    words_by_frequency = sort_array(
        collect_list(struct((-col("n")).alias("rarity"), "word"))
    )
    groups = (
        _assign_candidate_groups(words, tiling)
        .repartition(*_BLOCKING_KEY)
        .groupBy(*_BLOCKING_KEY)
        .agg(words_by_frequency.alias("members"))
    )
    partial_stats = groups.mapInArrow(
        partial(_compare_candidates, tiling.block),
        "word string, n_near long, rarity long, nearest string",
    )
    neighbor_stats = partial_stats.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(struct("rarity", "nearest")).alias("top")
    )
    return neighbor_stats.selectExpr(
        "word", "n_near", "top.nearest", "-top.rarity AS nearest_n"
    )


def _assign_candidate_groups(words: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Return one row per word and candidate group, dropping singleton groups and splitting oversized ones."""
    lengths_expr = "explode(array(length(word), length(word) + 1L)) AS longer"
    pending = words.selectExpr("word", "n", lengths_expr).withColumns(
        {"first": lit(0), "end": col("longer")}
    )
    window_bounds = {
        "first": expr(f"first + (end - first) * part DIV {tiling.windows}"),
        "end": expr(f"first + (end - first) * (part + 1) DIV {tiling.windows}"),
    }
    context_hash = expr("xxhash64(left(word, first), right(word, longer - end))")
    is_oversized = expr(
        f"size > {tiling.block} AND size * longer > {tiling.group_cells} AND end - first > 1"
    )

    assignments = []
    while not assignments or not pending.isEmpty():
        subwindows = pending.withColumn(
            "part", explode(lit(list(range(tiling.windows))))
        ).withColumns(window_bounds)
        members = (
            subwindows.filter("first < end")
            .withColumn("outside", context_hash)
            .select("word", "n", *_BLOCKING_KEY)
        )
        group_sizes = members.groupBy(*_BLOCKING_KEY).agg(
            count("*").alias("size"), F.max(length("word")).alias("longest")
        )
        candidates = materialize(
            join_null_safe(
                members,
                group_sizes.filter("size > 1 AND longest = longer"),
                _BLOCKING_KEY,
            )
        )
        assignments.append(candidates.filter(~is_oversized))
        pending = candidates.filter(is_oversized)
    return union_by_name(assignments)


def _compare_candidates(block: int, groups: Batches) -> Batches:
    """Yield each word's neighbor count and most frequent neighbor per group. Members must be presorted by frequency."""
    for batch in groups:
        lengths = batch["longer"].to_numpy()
        for max_length in np.unique(lengths).tolist():
            same_length_groups = batch.filter(lengths == max_length)
            members, group_ids = (
                same_length_groups["members"].flatten(),
                same_length_groups["members"].value_parent_indices().to_numpy(),
            )
            window_start, window_end = (
                same_length_groups[name].to_numpy()[group_ids]
                for name in ("first", "end")
            )
            counts = np.zeros(len(members), np.int64)
            nearest_idx = np.full(len(members), len(members))
            for left_idx, right_idx, edit_pos in _find_single_edit_pairs(
                members.field("word").to_pylist(), group_ids, max_length, block
            ):
                in_window = (window_start[left_idx] <= edit_pos) & (
                    edit_pos < window_end[left_idx]
                )
                for word_idx, neighbor_idx in (
                    (left_idx[in_window], right_idx[in_window]),
                    (right_idx[in_window], left_idx[in_window]),
                ):
                    np.add.at(counts, word_idx, 1)
                    np.minimum.at(nearest_idx, word_idx, neighbor_idx)
            matched_idx = np.flatnonzero(counts)
            rarity, nearest_words = members.take(nearest_idx[matched_idx]).flatten()
            matched_words = members.field("word").take(matched_idx)
            yield pa.record_batch(
                {
                    "word": matched_words,
                    "n_near": counts[matched_idx],
                    "rarity": rarity,
                    "nearest": nearest_words,
                }
            )


def _find_single_edit_pairs(
    words: list[str], group_ids: np.ndarray, max_length: int, block: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield same-group word pairs at edit distance 1, as arrays of left indices, right indices and edit positions."""
    block = max(min(block, isqrt(CELLS_PER_BATCH // max_length)), 1)
    is_shorter = np.array([len(word) < max_length for word in words])
    matrices = [
        _pad_code_points(rows, is_shorter, max_length, block)
        for rows in (words, [word[::-1] for word in words])
    ]
    left_blocks, right_blocks = _list_block_pairs(group_ids, block)
    tiles_per_batch = max(CELLS_PER_BATCH // (block * block * max_length), 1)
    for start in range(0, len(left_blocks), tiles_per_batch):
        left, right = (
            left_blocks[start : start + tiles_per_batch],
            right_blocks[start : start + tiles_per_batch],
        )
        prefix_len, suffix_len = (
            (matrix[left][:, :, None] != matrix[right][:, None]).argmax(axis=-1)
            for matrix in matrices
        )
        tile, row, column = np.nonzero(prefix_len + suffix_len >= max_length - 1)
        pairs = np.stack(
            [
                left[tile] * block + row,
                right[tile] * block + column,
                prefix_len[tile, row, column],
            ]
        )
        left_idx, right_idx, edit_pos = pairs[
            :, (pairs[0] < pairs[1]) & (pairs[1] < len(words))
        ]
        is_valid = (group_ids[left_idx] == group_ids[right_idx]) & ~(
            is_shorter[left_idx] & is_shorter[right_idx]
        )
        yield left_idx[is_valid], right_idx[is_valid], edit_pos[is_valid]


def _pad_code_points(
    words: list[str], is_shorter: np.ndarray, max_length: int, block: int
) -> np.ndarray:
    """Convert words to a padded array of code points, indexed by block, row and position."""
    code_points = np.array(words, f"<U{max_length}").view("<u4").reshape(-1, max_length)
    code_points[is_shorter, -1] = PAD_CODE_POINT
    return np.pad(
        code_points, ((0, -len(words) % block), (0, 0)), constant_values=PAD_CODE_POINT
    ).reshape(-1, block, max_length)


def _list_block_pairs(
    group_ids: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return block pairs that share a group: each block with itself and with later blocks its last group spans."""
    block_ids = np.arange(-(-len(group_ids) // block))
    last_group_ids = group_ids[np.minimum((block_ids + 1) * block, len(group_ids)) - 1]
    pair_counts = (
        (np.searchsorted(group_ids, last_group_ids, "right") - 1) // block
        - block_ids
        + 1
    )
    left_blocks = np.repeat(block_ids, pair_counts)
    return left_blocks, left_blocks + np.arange(len(left_blocks)) - np.repeat(
        np.cumsum(pair_counts) - pair_counts, pair_counts
    )
