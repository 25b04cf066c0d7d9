"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.operators.joins import Lookup, join_lookup
from countylens.workspace import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each integer ``node`` linked to another by the edges ``(a, b)``.

    This is a parallel union-find. Each iteration merges every node with its minimum neighbour and relabels the
    edges, until no edges remain. The mappings are then composed in reverse to find each node's root.
    Neighbours are selected with an aggregation and edges relabelled with a skew-safe join, so high-degree nodes
    are not a bottleneck. Each label is the id of a node in the component.
    """
    edges, metrics = checkpoint_with_metrics(_normalize_edges(edges), count="count(*)")
    mappings: list[Lookup] = []
    while metrics["count"]:
        mapping = Lookup.of(_min_neighbours(edges, len(mappings)))
        mappings.append(mapping)
        for _ in ("a", "b"):
            edges = join_lookup(edges.toDF("node", "b"), mapping, ["node"]).selectExpr(
                "b AS a", "target AS b"
            )
        edges, metrics = checkpoint_with_metrics(
            _normalize_edges(edges), count="count(*)"
        )

    labels = (mappings.pop().rows if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labels = join_lookup(
            mapping.rows, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = labels.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``target`` among itself and its neighbours.

    The first three iterations rank nodes by id, which collapses stars and cliques immediately. After that, a new
    random order is used every three iterations. This shrinks any graph by a constant fraction, so even a long
    chain converges in O(log n) iterations.
    """
    seed = iteration // 3
    rank_sql = f"xxhash64({seed}, {{}})".format if seed else str
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF({rank_sql('a')} < {rank_sql('b')}, a, b) AS target",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(target, {rank_sql('target')}) AS target"))
    )
