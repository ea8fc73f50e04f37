"""Connected components of an undirected graph given as an edge table.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregates and joins over the edge table, and the number of rounds grows
with the logarithm of the component size rather than its diameter. Each
round's edges are checkpointed to the shared checkpoint folder so the plan
stays short and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import cut_lineage


# A round's edges are written by as many tasks as their number needs.
EDGES_PER_TASK = 100_000


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _stored_if_large(smallest: DataFrame, tasks: int) -> DataFrame:
    """Store the minima of a large graph before they are joined.

    A join with an aggregate keeps the aggregate's partitions, and a hub's
    edges meet in one task; joined with a stored table, they can be split.
    """
    return cut_lineage(smallest) if tasks > 1 else smallest


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    smallest = _stored_if_large(smallest, tasks)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    smallest = _stored_if_large(down.groupBy("u").agg(F.min("v").alias("m")), tasks)
    to_min = down.join(smallest, "u").where(F.col("v") != F.col("m"))
    return (
        to_min.select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .unionByName(smallest.select(F.col("u").alias("src"), F.col("m").alias("dst")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent.

    One job: per child its parent count, joined with the set of parents.
    """
    children = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    parents = edges.select(F.col("dst").alias("src")).distinct().withColumn("is_parent", F.lit(True))
    marked = children.join(parents, "src", "left")
    bad = (F.col("n") > 1) | F.col("is_parent").isNotNull()
    return marked.where(bad).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component): component is the smallest node id connected to the node.

    ``edges`` has columns src and dst. Nodes without edges are not listed.
    """
    current = cut_lineage(
        edges.select(
            F.least("src", "dst").alias("dst"), F.greatest("src", "dst").alias("src")
        )
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    tasks = 1 + current.count() // EDGES_PER_TASK
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current, tasks), tasks).coalesce(tasks))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    children = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return children.unionByName(roots)


# Edges that a task holds before it thins them out.
EDGES_AT_ONCE = 1_000_000


def _stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest one that it is connected to."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[: len(src)], ends[len(src) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        open_edges = root[a] != root[b]
        a, b = root[a[open_edges]], root[b[open_edges]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def thinned(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same connected components: at most one per node and partition or so.

    Each task replaces its edges by stars, a bounded number at a time, so a
    dense graph is neither shuffled nor stored.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size, limit = 0, EDGES_AT_ONCE
        for batch in batches:
            held.append((batch.column("src").to_numpy(), batch.column("dst").to_numpy()))
            size += batch.num_rows
            if size > limit:
                held = [_stars(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                limit = max(EDGES_AT_ONCE, 2 * size)
        if held:
            src, dst = _stars(*map(np.concatenate, zip(*held, strict=True)))
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    return edges.select("src", "dst").dropna().mapInArrow(thin, edges.select("src", "dst").schema)


def component_sizes(components: DataFrame) -> DataFrame:
    """Add group_size, the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component")
