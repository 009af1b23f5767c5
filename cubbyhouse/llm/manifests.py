"""Build and verify Merkle manifests: one root hash per dataset and a short inclusion proof per row.

Each shard has a binary hash tree over its rows, and a top-level tree combines the shard roots
(*subroots*). Instead of pointers, each node stores the interval of leaf ranks it covers, ``[low, high)``,
so its ancestors are the nodes whose intervals contain it. Ancestors are found by joining on level and
rank bucket, and a sibling's interval is the parent's interval minus the node's.

Trees and proofs are built one *tier* of levels at a time. This limits every group and join key to
2**tier rows regardless of shard size, and only the tree height is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from cubbyhouse.operators.ordering import assign_range_slices, with_row_number
from cubbyhouse.operators.relational import (
    with_membership_flag,
    join_null_safe,
    union_by_name,
)
from cubbyhouse.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class _MerkleTier(NamedTuple):
    """The ``nodes`` of one level, and their ``ancestors`` on the ``levels`` above it."""

    levels: range
    nodes: DataFrame
    ancestors: DataFrame


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return a row's hex SHA-256. Each field is encoded as ``<UTF-8 byte count>:<text>``, or ``-`` if null."""
    strings = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in strings
    ]
    return _sha256_concat(*length_prefixed)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shard_col: str = "lang",
    keep: Sequence[str] = (),
    tier: int = 8,
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    Leaves are sorted by id within each shard, and subroots by ``shard_col``, nulls first. Each parent is
    the hash of its two children's hex digests; an unpaired last node is hashed on its own. A proof has
    one step per level up to the root, with the sibling in ``left`` or ``right``, or neither if unpaired.

    Null and empty fields hash differently, and null is a shard of its own. Ties on id are broken by leaf
    digest, and each duplicate row gets its own leaf. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. The result does not depend on ``tier``.
    """
    if not 1 <= tier <= 16:
        raise ValueError("a tier has between 1 and 16 levels")
    # Wrap the shard in a struct to make the join key null-safe.
    tree_key = struct(col(shard_col).alias("shard")).alias("tree")
    rows = docs.select(
        tree_key,
        struct("doc_id", *keep).alias("item"),
        leaf_digest(fields).alias("digest"),
    )
    shard_tiers, subroots = _build_tiers(_build_leaves(rows, col("item.doc_id")), tier)
    shards = subroots.selectExpr("0 AS tree", "tree AS item", "digest")
    top_tiers, root = _build_tiers(_build_leaves(shards, col("item")), tier)

    empty_proof = "CAST(array() AS array<struct<left: string, right: string>>) AS proof"
    shard_proofs = _propagate_proofs(
        top_tiers, root.selectExpr("tree", "low", "digest AS root", empty_proof)
    )
    row_proofs = _propagate_proofs(
        shard_tiers,
        shard_proofs.selectExpr(
            "item AS tree", "0L AS low", "digest AS subroot", "root", "proof"
        ),
    )
    return row_proofs.selectExpr("item.*", "digest AS leaf", "subroot", "root", "proof")


def verify_proofs(manifest: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, the root recomputed from ``leaf_col`` and the proof, and a ``verified`` flag.

    A row is verified if ``folded_root`` equals ``root``. A null digest gives a null ``folded_root`` and is not verified.
    """
    computed_root = aggregate(
        "proof",
        col(leaf_col),
        lambda digest, step: _sha256_concat(step.left, digest, step.right),
    )
    with_root = manifest.withColumn(
        "folded_root", when(col(leaf_col).isNotNull(), computed_root)
    )
    return with_root.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def verify_copy(
    copy_df: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    root: str | None = None,
) -> DataFrame:
    """Verify a copy of a dataset against its manifest. Return ``doc_id`` and a ``finding`` for each entry.

    An entry is ``intact`` if its proof verifies a row of the copy, otherwise ``altered`` if a row has its
    id, otherwise ``missing``. Each distinct row that matches no entry is reported as ``unlisted``.

    Anyone who can tamper with the copy may also be able to rebuild its manifest. Pass an independently
    published ``root`` to verify the proofs against that instead. A row deleted from both the copy and the
    manifest is not reported; detecting that requires rebuilding the copy's manifest and comparing roots.
    """
    if root is not None:
        manifest = manifest.withColumn("root", lit(root.lower()))
    copy_leaves = materialize(
        copy_df.select("doc_id", leaf_digest(fields).alias("leaf")).distinct()
    )
    entries = verify_proofs(
        with_membership_flag(
            manifest.select("doc_id", "leaf", "root", "proof"),
            copy_leaves,
            "leaf",
            "present",
        )
    )
    entries = join_null_safe(
        entries,
        copy_leaves.selectExpr("doc_id", "true AS named").distinct(),
        ["doc_id"],
        "left",
    )
    finding_expr = "CASE WHEN present = 1 AND verified THEN 'intact' WHEN named THEN 'altered' ELSE 'missing' END AS finding"
    entries = materialize(entries.selectExpr("doc_id", "leaf", finding_expr))
    unmatched = copy_leaves.join(entries.select("leaf").distinct(), "leaf", "left_anti")
    altered_ids = entries.filter("finding = 'altered'").select("doc_id").distinct()
    unlisted = join_null_safe(
        unmatched, altered_ids, ["doc_id"], "left_anti"
    ).withColumn("finding", lit("unlisted"))
    return union_by_name([entries, unlisted]).drop("leaf")


def sibling_digests(proof: Column) -> Column:
    """Return the sibling digests in a proof, ordered from leaf to root."""
    return array_compact(transform(proof, lambda step: coalesce(step.left, step.right)))


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _build_leaves(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Convert ``(tree, item, digest)`` rows to leaf nodes by adding their rank intervals and tree ``size``."""
    # Duplicate rows are interchangeable. The serial number only spreads them across range slices to avoid skew.
    order_cols = ["key", "digest", "serial"]
    keyed = materialize(
        rows.withColumns({"key": sort_key, "serial": monotonically_increasing_id()})
    )
    ranked = with_row_number(
        assign_range_slices(keyed, ["tree", *order_cols]),
        ["tree"],
        order_cols,
        "high",
        total="size",
    )
    return materialize(
        ranked.selectExpr("tree", "size", "high - 1 AS low", "high", "digest", "item")
    )


def _build_tiers(nodes: DataFrame, tier: int) -> tuple[list[_MerkleTier], DataFrame]:
    """Return the tiers built over the given leaves, lowest first, and the root of each tree."""
    height = max(((nodes.agg(F.max("size")).first()[0] or 1) - 1).bit_length(), 1)
    tiers = []
    for base_level in range(0, height, tier):
        levels = range(base_level + 1, min(base_level + tier, height) + 1)
        tiers.append(
            _MerkleTier(levels, nodes, materialize(_build_ancestors(nodes, levels)))
        )
        nodes = (
            tiers[-1]
            .ancestors.filter(col("level") == levels[-1])
            .select("tree", "size", "low", "high", "digest")
        )
    return tiers, nodes


def _build_ancestors(nodes: DataFrame, levels: range) -> DataFrame:
    """Build the nodes at ``levels`` with their ``children``. A shorter tree's root is carried to the top unchanged."""

    def build_level_expr(level: int) -> str:
        child_col = f"level_{level - 1}"
        return f"""transform(transform(sequence(1, size({child_col}), 2), at -> slice({child_col}, at, 2)), run -> named_struct(
            'level', {level},
            'low', run[0].low,
            'high', element_at(run, -1).high,
            'digest', IF(size > {2 ** (level - 1)}, sha2(concat_ws('', run.digest), 256), run[0].digest),
            'children', transform(run, child -> struct(child.low, child.high, child.digest)))) AS level_{level}"""

    sorted_nodes = sort_array(collect_list(struct("low", "high", "digest"))).alias(
        f"level_{levels[0] - 1}"
    )
    subtrees = nodes.groupBy(
        "tree", "size", shiftright("low", levels[-1]).alias("block")
    ).agg(sorted_nodes)
    for level in levels:
        subtrees = subtrees.selectExpr("*", build_level_expr(level))
    ancestors = subtrees.select(
        "tree", "size", inline(concat(*[f"level_{level}" for level in levels]))
    )
    ancestors = ancestors.withColumn("hashed", expr("size > shiftleft(1L, level - 1)"))
    return ancestors.filter(col("hashed") | (col("level") == levels[-1]))


def _propagate_proofs(tiers: Sequence[_MerkleTier], proofs: DataFrame) -> DataFrame:
    """Propagate each root's columns down to its leaves, prepending each tier's steps to ``proof``."""
    inherited_cols = [name for name in proofs.columns if name not in ("tree", "low")]
    for tier in reversed(tiers):
        block = shiftright("low", tier.levels[-1]).alias("block")
        nodes = tier.nodes.select(
            "tree", "low", struct(*tier.nodes.drop("tree", "low").columns).alias("own")
        )
        nodes_with_steps = (
            union_by_name([nodes, _build_proof_steps(tier)])
            .select("*", block)
            .repartition("tree", "block")
            .groupBy("tree", "block", "low")
            .agg(
                first("own", ignorenulls=True).alias("own"),
                sort_array(collect_list("step")).alias("steps"),
            )
        )
        joined = nodes_with_steps.join(
            proofs.select("tree", block, *inherited_cols), ["tree", "block"]
        )
        joined = joined.withColumn("proof", concat("steps.sides", "proof"))
        proofs = joined.select("tree", "low", "own.*", *inherited_cols)
    return proofs


def _build_proof_steps(tier: _MerkleTier) -> DataFrame:
    """Return one proof ``step`` of sibling digests per node and ancestor. Nodes are keyed by ``tree`` and ``low``."""
    bucket = "shiftright(low, level) AS bucket"
    levels = explode(lit(list(tier.levels))).alias("level")
    node_levels = tier.nodes.select("tree", "low", levels).selectExpr(
        "tree", "level", bucket, "low AS rank"
    )
    ancestors = tier.ancestors.filter("hashed").selectExpr(
        "tree", "level", bucket, "low", "high", "children"
    )
    node_ancestors = node_levels.join(ancestors, ["tree", "level", "bucket"]).filter(
        "low <= rank AND rank < high"
    )
    paths = node_ancestors.selectExpr(
        "*",
        "filter(children, child -> child.low <= rank AND rank < child.high)[0] AS own",
    )

    def get_child_digest(low: str, high: str) -> Column:
        return expr(
            f"get(filter(children, child -> child.low = {low} AND child.high = {high}), 0).digest"
        )

    siblings = struct(
        get_child_digest("low", "own.low").alias("left"),
        get_child_digest("own.high", "high").alias("right"),
    )
    return paths.select(
        "tree",
        col("rank").alias("low"),
        struct("level", siblings.alias("sides")).alias("step"),
    )
