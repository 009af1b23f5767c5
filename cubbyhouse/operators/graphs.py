"""Graph components computed with iterative joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from cubbyhouse.operators.relational import join_null_safe, union_by_name
from cubbyhouse.sources.scratch import materialize


def find_roots(forest: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` rows, in which a root is its own parent, to ``(node, component)``.

    Uses pointer jumping: each iteration replaces parents with grandparents, so a chain of n nodes
    takes about log2(n) iterations.
    """
    forest = materialize(forest.withColumn("before", col("node")))
    while not forest.filter("parent != before").isEmpty():
        grandparents = forest.selectExpr("node AS parent", "parent AS grandparent")
        compressed = forest.join(grandparents, "parent").selectExpr(
            "node", "grandparent AS parent", "parent AS before"
        )
        forest = materialize(compressed)
    return forest.selectExpr("node", "parent AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(one, other)`` edges with the minimum node of its ``component``.

    Each node is attached to its minimum neighbour, each tree is contracted to its root, and the
    process repeats on the remaining edges between roots. The node count halves at least every two
    levels. Neighbours are only aggregated, never collected, so high-degree nodes are safe.
    """
    edges = materialize(edges.select("one", "other").hint("rebalance"))
    levels = []
    while not levels or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node", "least(one, other) AS parent"
        )
        roots = find_roots(
            endpoints.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        levels.append(roots)
        for endpoint_col in ("one", "other"):
            edges = (
                edges.join(roots.toDF(endpoint_col, "root"), endpoint_col)
                .drop(endpoint_col)
                .withColumnRenamed("root", endpoint_col)
            )
        contracted_edges = edges.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = materialize(contracted_edges.distinct())

    components = levels.pop()
    for roots in reversed(levels):
        joined = roots.join(components.toDF("component", "above"), "component", "left")
        components = joined.selectExpr(
            "node", "coalesce(above, component) AS component"
        )
    return components


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components of ``(source, target)`` edges as ``(node, component)``.

    Each node is labelled with the leader among its ancestors and the leader among its descendants.
    If the two labels match, the node belongs to that leader's component. Nodes in one component always
    get the same label pair, so edges between different pairs are dropped and the process repeats.
    """
    edges = materialize(edges.select("source", "target").distinct())
    nodes = edges.select(explode(array("source", "target")).alias("node"))
    assignments = [
        nodes.withColumn("leader", lit(None).cast(nodes.schema["node"].dataType))
    ]
    while not edges.isEmpty():
        labels = _propagate_labels(edges)
        assignments.append(
            labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS leader"
            )
        )
        unresolved = labels.filter("upstream != downstream")
        same_label_edges = edges.join(
            unresolved.withColumnRenamed("node", "source"), "source"
        ).join(
            unresolved.withColumnRenamed("node", "target"),
            ["target", "upstream", "downstream"],
        )
        edges = materialize(same_label_edges.select("source", "target"))
    return (
        union_by_name(assignments)
        .groupBy("node")
        .agg(coalesce(F.max("leader"), col("node")).alias("component"))
    )


def describe_components(components: DataFrame) -> DataFrame:
    """Replace ``component`` in ``(node, component)`` rows with that component's ``lowest`` node and ``size``."""
    summary = components.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return join_null_safe(components, summary, ["component"]).drop("component")


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Label each node with its ``upstream`` and ``downstream`` leader, which may be the node itself.

    The leader is the node with the smallest id hash, which avoids worst-case id orderings on chains.
    Each node receives labels from its neighbours and from its current leader, which shortcuts long paths.
    """
    both_directions = expr("""inline(array(
            named_struct('along', true, 'sender', source, 'node', target),
            named_struct('along', false, 'sender', target, 'node', source)))""")
    message_edges = edges.select(both_directions)
    self_loops = message_edges.selectExpr(
        "explode(array(true, false)) AS along", "node AS sender", "node"
    )
    min_hash_leader = min_by("leader", xxhash64("leader")).alias("leader")

    initial_labels = union_by_name([message_edges, self_loops]).withColumnRenamed(
        "sender", "leader"
    )
    labels = initial_labels.groupBy("along", "node").agg(min_hash_leader)
    while True:
        shortcuts = labels.selectExpr(
            "along", "explode(array(node, leader)) AS sender", "node"
        )
        sender_labels = labels.selectExpr("along", "node AS sender", "leader")
        messages = union_by_name([message_edges, shortcuts]).join(
            sender_labels, ["along", "sender"]
        )
        previous_leader = F.max(expr("IF(sender = node, leader, NULL)")).alias("before")
        labels = materialize(
            messages.groupBy("along", "node").agg(min_hash_leader, previous_leader)
        )
        if labels.filter("leader != before").isEmpty():
            break
    return labels.groupBy("node").agg(
        F.max(expr("IF(along, leader, NULL)")).alias("upstream"),
        F.max(expr("IF(along, NULL, leader)")).alias("downstream"),
    )
