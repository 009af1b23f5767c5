"""Match strings at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    right,
    sequence,
    sha2,
    shiftright,
    substr,
    unhex,
    xxhash64,
)

from cubbyhouse.operators.relational import join_null_safe, union_by_name
from cubbyhouse.sources.scratch import materialize


def find_single_edit_edges(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(one, other)`` edges connecting nodes with equal ``blocking_keys`` and texts at edit distance 1.

    Texts must be unique within a block and must not be null or empty. Each text is exploded into its
    deletion variants, one per code point. Equal variants at the same position indicate a substitution,
    and a variant equal to a full text indicates an insertion. Matching nodes are linked to the minimum
    node of their group, so a group of any size needs one edge per member. Texts are shuffled as digests,
    which keeps shuffle size linear in text length. Texts that cannot match are filtered out first.
    """
    df = materialize(
        _filter_by_shared_prefix_or_suffix(
            df.select(*blocking_keys, node_col, text_col),
            node_col,
            text_col,
            blocking_keys,
        )
    )
    positions = df.select(
        *blocking_keys,
        node_col,
        text_col,
        explode(sequence(lit(1), F.length(text_col))).alias("_place"),
    )
    variant = concat(
        left(text_col, col("_place") - 1), substr(text_col, col("_place") + 1)
    )
    variant_digests = positions.select(
        *blocking_keys,
        "_place",
        unhex(sha2(variant, 256)).alias("_digest"),
        col(node_col).alias("one"),
    )
    text_digests = df.select(
        *blocking_keys,
        unhex(sha2(text_col, 256)).alias("_digest"),
        col(node_col).alias("one"),
    )

    group_keys = [*blocking_keys, "_digest", "_place"]
    representatives = variant_digests.groupBy(*group_keys).agg(
        F.min("one").alias("other"), count("*").alias("_members")
    )
    substitutions = join_null_safe(
        variant_digests, representatives.filter("_members > 1"), group_keys
    )
    insertions = representatives.join(text_digests, [*blocking_keys, "_digest"])
    return (
        union_by_name([substitutions, insertions])
        .select("one", "other")
        .filter("one != other")
        .distinct()
    )


def _filter_by_shared_prefix_or_suffix(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose text shares a prefix or suffix with another of similar length. No true match is dropped.

    A single edit leaves the first or last half of the shorter text unchanged. Each text is hashed as both
    the shorter and the longer of a pair, giving four hashes per text. A collision only keeps an extra row.
    """
    affix_hashes = [
        xxhash64(
            *blocking_keys,
            length,
            lit(side),
            extract_affix(text_col, shiftright(length, 1)),
        )
        for length in (F.length(text_col), F.length(text_col) - 1)
        for side, extract_affix in enumerate((left, right))
    ]
    hashed = df.select(node_col, explode(array(*affix_hashes)).alias("_half"))
    shared_hashes = hashed.groupBy("_half").count().filter("count > 1")
    return df.join(
        join_null_safe(hashed, shared_hashes, ["_half"], "left_semi").select(node_col),
        node_col,
        "left_semi",
    )
