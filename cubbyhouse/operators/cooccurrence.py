"""Exact top-N co-occurring items for each item, scalable to very large baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, desc, every, xxhash64

from cubbyhouse.operators.relational import (
    join_null_safe,
    coalesce_zero,
    union_by_name,
    top_n_per_key,
)
from cubbyhouse.sources.scratch import materialize

LARGE_BASKET_SIZE = 100
# The equivalence classes of a large basket are self-joined in tiles of roughly TILE x TILE.
TILE = 256


def top_cooccurring_items(
    basket_items: DataFrame, count: int, large_basket_size: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return the top ``count`` co-occurring partners per ``item``, given distinct ``(basket, item)`` rows.

    The output columns are ``item``, ``rank``, ``partner``, ``shared`` (number of baskets containing
    both) and ``overlap`` (Jaccard similarity). Ties are broken by ascending partner.

    Only baskets with at most ``large_basket_size`` items are self-joined. Larger baskets are still
    counted exactly, but without enumerating their item pairs; see ``_add_large_basket_counts``.
    """
    basket_items = materialize(basket_items)
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") > large_basket_size)
    )
    has_large_baskets = not large_baskets.isEmpty()
    small_basket_items = (
        basket_items.join(large_baskets, "basket", "left_anti")
        if has_large_baskets
        else basket_items
    )
    pair_counts = (
        small_basket_items.join(
            small_basket_items.withColumnRenamed("item", "partner"), "basket"
        )
        .filter("item != partner")
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )
    if has_large_baskets:
        pair_counts = _add_large_basket_counts(
            pair_counts, basket_items.join(large_baskets, "basket", "left_semi"), count
        )

    top_pairs = top_n_per_key(
        pair_counts, ["item"], [desc("shared"), "partner"], count, "rank"
    )
    basket_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    with_counts = join_null_safe(
        top_pairs.join(basket_counts, "item"),
        basket_counts.toDF("partner", "partner_baskets"),
        ["partner"],
    )
    return with_counts.selectExpr(
        "item",
        "rank",
        "partner",
        "shared",
        "shared / (baskets + partner_baskets - shared) AS overlap",
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, basket_items: DataFrame, count: int
) -> DataFrame:
    """Add co-occurrence counts from large baskets for every pair that could reach an item's top N.

    Items in the same set of large baskets form an equivalence class, and large baskets contribute
    the same count to every pair from two given classes. A partner that shares no small basket with
    an item can therefore reach its top N only if it is among the lowest items of its class. A basket
    containing every item yields a single class, and so a few candidates per item instead of all pairs.
    """
    item_classes = _assign_equivalence_classes(basket_items)
    lowest_items = top_n_per_key(
        item_classes, ["class"], ["item"], count + 1, "position"
    )
    basket_classes = basket_items.join(
        item_classes.filter("item = class"), "item"
    ).select("basket", "class")
    class_pairs = _build_tiled_pairs(basket_classes).groupBy("class", "partner_class")
    class_pair_counts = materialize(class_pairs.agg(F.count("*").alias("long_shared")))

    class_partners = class_pair_counts.join(
        lowest_items.selectExpr("class AS partner_class", "item AS partner"),
        "partner_class",
    )
    top_class_partners = top_n_per_key(
        class_partners,
        ["class"],
        [desc("long_shared"), "partner"],
        count + 1,
        "position",
    )
    large_only_counts = item_classes.join(top_class_partners, "class").selectExpr(
        "item", "partner", "long_shared AS shared"
    )
    combined_counts = (
        pair_counts.join(item_classes, "item", "left")
        .join(item_classes.toDF("partner", "partner_class"), "partner", "left")
        .join(class_pair_counts, ["class", "partner_class"], "left")
        .select(
            "item",
            "partner",
            (col("shared") + coalesce_zero("long_shared")).alias("shared"),
        )
    )
    candidates = union_by_name(
        [combined_counts, large_only_counts.filter("item != partner")]
    )
    return candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared"))


def _assign_equivalence_classes(basket_items: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``class``: a representative item that occurs in exactly the same baskets.

    The representative is chosen by fingerprint and verified with a join. If verification fails
    because of a hash collision, the item becomes its own class.
    """
    fingerprints = basket_items.groupBy("item").agg(
        _fingerprint().alias("fingerprint"), F.count("*").alias("baskets")
    )
    representatives = fingerprints.groupBy("fingerprint", "baskets").agg(
        F.min("item").alias("class")
    )
    candidates = join_null_safe(
        basket_items,
        join_null_safe(fingerprints, representatives, ["fingerprint", "baskets"]),
        ["item"],
    )
    memberships = basket_items.selectExpr("basket", "item AS class", "true AS held")
    grouped = join_null_safe(
        candidates, memberships, ["basket", "class"], "left"
    ).groupBy("item", "class")
    verified = grouped.agg(every(col("held").isNotNull()).alias("confirmed"))
    return materialize(
        verified.selectExpr("item", "IF(confirmed, class, item) AS class")
    )


def _fingerprint() -> Column:
    return bit_xor(xxhash64("basket"))


def _build_tiled_pairs(basket_classes: DataFrame) -> DataFrame:
    """Return all ``(class, partner_class)`` pairs per basket, using the tile as the join key to avoid skew."""
    grid_widths = basket_classes.groupBy("basket").agg(
        ceil(F.count("*") / TILE).alias("width")
    )
    tiled = join_null_safe(basket_classes, grid_widths, ["basket"]).selectExpr(
        "basket",
        "class",
        "pmod(xxhash64(class), width) AS own",
        "explode(sequence(0, width - 1)) AS other",
    )
    return tiled.join(
        tiled.toDF("basket", "partner_class", "other", "own"),
        ["basket", "own", "other"],
    )
