"""Connected components of a list of links, however long their chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import cut_lineage


def _mark(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a pass changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first())


def link_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two kinds of star: every larger neighbour of a node is linked
    with the node's smallest neighbour, then every smaller neighbour is.  The
    links end as one star around each component's smallest node, after a
    number of passes that grows with the logarithm of the longest chain.  The
    loop ends only when a pass changes nothing.  Minima are combined in each
    task before the shuffle, so a node with very many links costs one row per
    task.  Links from a node to itself and null ends are left out.
    """
    links = cut_lineage(
        links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    )
    mark = _mark(links)
    while mark[0]:
        both = links.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(
            links.select(F.col("high").alias("u"), F.col("low").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low != m").select(F.col("m").alias("low"), F.col("low").alias("high"))
        links = cut_lineage(small.unionByName(least.select(F.col("m").alias("low"), "high")).distinct())
        before, mark = mark, _mark(links)
        if before == mark:
            break
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
