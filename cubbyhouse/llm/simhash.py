"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of each. Every
distinct fingerprint therefore emits the variants in that Hamming ball, and a shuffle on the variant
colocates all matching pairs. Fingerprints are deduplicated before variants are generated, so bucket
size is bounded by the size of the ball regardless of data skew.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from cubbyhouse.llm.batches import make_row_udf
from cubbyhouse.llm.documents import KEY, with_document_key, restore_columns
from cubbyhouse.operators.graphs import connected_components
from cubbyhouse.operators.relational import join_null_safe, top_n_per_key
from cubbyhouse.sources.scratch import materialize

BITS = 64
SEED = 42
# Each fingerprint has 65 variants up to distance 2 and 2,081 up to 4. Beyond that the shuffle is too large.
MAX_DISTANCE = 4
# Bit counts are summed as uint16, so shingles are batched to avoid overflow.
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates; ties yield 0. A text with fewer
    than ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_simhash(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)),
            "<u8",
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    return make_row_udf(compute_simhash, "long")(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges ``(one, other)`` that connect all ``fingerprint`` values within ``max_distance`` bits.

    Each bucket's hub is its smallest fingerprint within ``max_distance // 2`` bits of the variant.
    Every member is within ``max_distance`` of the hub, so linking members to the hub gives the same
    connected components as emitting all matching pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    bit_flips = (
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    fingerprint = col("fingerprint")
    # Repartition explicitly, or Spark would coalesce these small rows into a few tasks that generate all variants.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select(fingerprint)
        .distinct()
        .repartition(num_partitions, fingerprint)
    )
    exploded = distinct_fingerprints.select(
        fingerprint, explode(lit(masks)).alias("mask")
    )
    variants = exploded.select(
        fingerprint, fingerprint.bitwiseXOR(col("mask")).alias("variant")
    )
    hub_candidate = when(
        bit_count(fingerprint.bitwiseXOR(col("variant"))) <= max_distance // 2,
        fingerprint,
    )
    candidate_edges = variants.select(
        F.min(hub_candidate).over(Window.partitionBy("variant")).alias("one"),
        fingerprint.alias("other"),
    )
    return (
        candidate_edges.filter("one != other")
        .distinct()
        .filter(expr("bit_count(one ^ other)") <= max_distance)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Null ids sort last, so
    ``component_id`` is null only when every id in the group is null. Long texts are processed in full
    and duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each group of ``find_near_duplicate_groups``."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.filter("first = leader").select(
        *[f"leader.{name}" for name in KEY]
    )
    deduplicated = top_n_per_key(
        with_document_key(docs), KEY, [col("rest").cast("string")], 1, "copy"
    )
    representative_docs = deduplicated.join(representative_keys, KEY, "left_semi")
    return restore_columns(representative_docs, changed=lit(False))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_document_key(docs).select(
            *KEY, "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its lowest-id document (``first``) and that of its group (``leader``)."""
    doc_sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min(doc_sort_key).alias("first")
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = first_docs.join(components, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return materialize(
        join_null_safe(members, representatives, ["component"]).drop("component")
    )
