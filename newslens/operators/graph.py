"""Keyword graphs from title token arrays: TextRank and connected components.

Both are iterative DataFrame jobs: every iteration is a join of the current
node values with the edge list and a ``groupBy`` per node.  Lineage is cut by
reliable checkpoints every few iterations, so a lost executor never replays
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.components import link_components
from newslens.operators.joins import broadcast_if_small
from newslens.session import cut_lineage


def adjacency_edges(rows: DataFrame, tokens: str = "title_tokens") -> DataFrame:
    """Undirected edges ``(a, b, w)`` with a < b: adjacent distinct token pairs, counted."""
    steps = F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1)))
    pairs = rows.select(
        F.explode(
            F.transform(steps, lambda i: F.struct(F.get(tokens, i - 1).alias("x"), F.get(tokens, i).alias("y")))
        ).alias("p")
    ).select("p.x", "p.y")
    pairs = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != F.col("y")))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("w")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """Weighted PageRank ``(node, score)`` over undirected weighted edges.

    ``s(v) = (1 - d)/N + d * sum_u s(u) w(u,v) / W(u)``, scores summing to 1.
    The edges are undirected, so the iteration has real eigenvalues and
    Chebyshev acceleration applies: each round also uses the scores of the
    round before the last, which takes less than half the rounds.  A link from
    every node to itself carries these along, so a round is one join and one
    aggregation.  Stops when the L1 change of a round is below ``tol``, and
    raises an error if ``max_iter`` rounds don't reach it.
    """
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("w_total"))
    shares = directed.join(out_weight, "src").select(F.col("src").alias("node"), "dst", (F.col("w") / F.col("w_total")).alias("share"))
    itself = out_weight.select(F.col("src").alias("node"), F.col("src").alias("dst"), F.lit(None).cast("double").alias("share"))
    links = cut_lineage(shares.unionByName(itself))
    n = links.where("share is null").count()
    if n == 0:
        return links.select("node", F.lit(0.0).alias("score")).limit(0)
    ranks = cut_lineage(links.where("share is null").select("node", F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("last")))
    teleport = (1 - damping) / n
    weight = 1.0
    for i in range(1, max_iter + 1):
        if i > 1:
            weight = 1 / (1 - damping**2 * (0.5 if i == 2 else weight / 4))
        own = F.col("share").isNull()
        sums = ranks.join(links, "node").groupBy(F.col("dst").alias("node")).agg(
            F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0)).alias("given"),
            F.max(F.when(own, F.col("score"))).alias("score"),
            F.max(F.when(own, F.col("last"))).alias("last"),
        )
        step = F.lit(weight) * (damping * F.col("given") + teleport - F.col("last")) + F.col("last")
        ranks = sums.select("node", step.alias("score"), F.col("score").alias("last"))
        if i % check_every == 0 or i == max_iter:
            ranks = cut_lineage(ranks)
            if ranks.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0] < tol:
                return ranks.select("node", "score")
    raise RuntimeError(f"scores still change by more than {tol} after {max_iter} rounds")


def cooccurrence_edges(rows: DataFrame, nodes: DataFrame, tokens: str = "title_tokens", min_rows: int = 3) -> DataFrame:
    """Edges ``(a, b)`` with a < b between nodes that share at least ``min_rows`` token arrays.

    Each row contributes each unordered pair of its distinct node tokens once;
    pairs are bounded by the length of one title.
    """
    node_list = broadcast_if_small(cut_lineage(nodes.select(F.col("keyword").alias("_node"))))
    present = (
        rows.select(F.monotonically_increasing_id().alias("_row"), tokens)
        .select("_row", F.explode(F.array_distinct(tokens)).alias("_node"))
        .join(node_list, "_node")
    )
    per_row = present.groupBy("_row").agg(F.array_sort(F.collect_list("_node")).alias("_nodes"))
    pairs = per_row.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_nodes",
                    lambda x, i: F.transform(F.slice("_nodes", i + 2, F.size("_nodes")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
                )
            )
        ).alias("p")
    ).select("p.a", "p.b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows).select("a", "b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node's smallest node id in its component, itself if it has no edge."""
    joined = link_components(edges)
    return nodes.select(F.col("keyword").alias("node")).join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
