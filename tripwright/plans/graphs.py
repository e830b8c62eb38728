"""Iterative graph algorithms over a DataFrame of edges from ``src`` to ``dst``.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
Fixed-point algorithms run until convergence.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tripwright.functions.expressions import register_pickle_by_value
from tripwright.plans.heavy_keys import find_heavy_keys
from tripwright.plans.lookup import salted_join
from tripwright.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its ``component``, omitting that smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which take a
    logarithmic number of iterations and never increase the edge count. The root of a very large
    component ends up in most edges, so the joins are salted.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    edges = links.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    edges = materialize(edges.where(high != low).distinct())
    while not _is_star_forest(edges):
        parents = edges.groupBy(high.alias("node")).agg(F.min(low).alias("least"))
        large_star = salted_join(
            edges, parents.withColumnRenamed("node", "low"), ["low"], "left"
        )
        large_star = large_star.select(high, coalesce(min_neighbour, low).alias("low"))
        new_parents = large_star.groupBy("high").agg(F.min(low).alias("least"))
        joined = salted_join(
            large_star, new_parents, ["high"], heavy=find_heavy_keys(edges, ["high"])
        )
        small_star = joined.select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges = materialize(small_star.distinct())
    return edges.select(high.alias("node"), low.alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Find the ``last`` node reachable from each ``src`` and its ``hops``, assuming no branches or cycles.

    Pointer jumping doubles the distance covered each iteration, so a chain of n edges takes log n iterations.
    """
    is_done = col("done")
    state = materialize(
        links.select(
            "src",
            col("dst").alias("last"),
            lit(1).alias("hops"),
            lit(False).alias("done"),
        )
    )
    while not state.where(~is_done).isEmpty():
        successors = state.select(
            col("src").alias("last"), struct("last", "hops", "done").alias("onward")
        )
        updated = (
            state.where(~is_done)
            .join(successors, "last", "left")
            .select(
                "src",
                coalesce("onward.last", "last").alias("last"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.done", lit(True)).alias("done"),
            )
        )
        state = materialize(state.where(is_done).unionByName(updated))
    return state.drop("done")


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and total incoming and outgoing edge ``weight`` of each ``node``.

    The teleportation mass and the scores of dangling nodes are redistributed uniformly.
    """
    links = materialize(links)
    weight = col("weight")
    endpoints = links.select(
        weight, posexplode(array("src", "dst")).alias("is_dst", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum(weight * col("is_dst")).alias("weight_in"),
            F.sum(weight * (1 - col("is_dst"))).alias("weight_out"),
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = links.join(nodes.withColumnRenamed("node", "src"), "src").select(
        col("src").alias("node"),
        "dst",
        (damping * weight / col("weight_out")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = materialize(
        transitions.union(nodes.select("node", col("node").alias("dst"), lit(0.0)))
    )
    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    for _ in range(iterations):
        contributions = transitions.join(scores, "node").groupBy(
            col("dst").alias("node")
        )
        incoming_scores, (total_score,) = materialize_with_metrics(
            contributions.agg(F.sum(col("share") * col("score")).alias("score")),
            F.sum("score"),
        )
        scores = incoming_scores.withColumn(
            "score", col("score") + (1 - total_score) / num_nodes
        )
    return nodes.join(scores, "node")


def shortest_paths(
    links: DataFrame, sources: DataFrame, partitioner: Callable[[Column], Column]
) -> DataFrame:
    """Compute the minimum total ``cost`` from any source to each reachable bigint ``node``.

    ``partitioner`` groups neighbouring nodes into blocks of bounded size. Each iteration runs Dijkstra on
    the blocks with pending nodes, so the iteration count depends on the blocks a path crosses, not its edges.
    """
    links = materialize(
        links.select(partitioner(col("src")).alias("block"), "src", "dst", "cost")
    )
    is_pending = col("pending")
    best_costs = materialize(
        sources.select(
            "node", lit(0).cast("bigint").alias("cost"), lit(True).alias("pending")
        )
    )
    while not best_costs.where(is_pending).isEmpty():
        frontier = best_costs.where(is_pending).select(
            partitioner(col("node")).alias("block"), "node", "cost"
        )
        active_edges = links.join(frontier.select("block"), "block", "semi")
        reached = (
            frontier.groupBy("block")
            .cogroup(active_edges.groupBy("block"))
            .applyInPandas(_run_block_dijkstra, best_costs.schema)
        )
        candidates = best_costs.withColumn("pending", lit(False)).unionByName(reached)
        min_costs = candidates.groupBy("node").agg(
            F.min(struct("cost", "pending")).alias("offer")
        )
        best_costs = materialize(min_costs.select("node", "offer.*"))
    return best_costs.drop("pending")


def _run_block_dijkstra(entered: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one block, marking nodes with no outgoing edges in it as pending."""
    adjacency = defaultdict(list)
    for src, dst, cost in zip(links["src"], links["dst"], links["cost"]):
        adjacency[src].append((dst, cost))
    queue = sorted(zip(entered["cost"], entered["node"]))
    settled = {}
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for neighbour, edge_cost in adjacency.get(node, ()):
                heapq.heappush(queue, (cost + edge_cost, neighbour))
    rows = [(node, cost, node not in adjacency) for node, cost in settled.items()]
    return pd.DataFrame(rows, columns=["node", "cost", "pending"])
