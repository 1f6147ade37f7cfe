"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.session import cut_lineage


def _pull(links: DataFrame) -> DataFrame:
    """Point both ends of every link ``a > b`` at the smallest neighbour of ``a``.

    The minima are combined on the map side and there is one per node, so a
    node with very many links only makes the left side of the join uneven,
    which adaptive execution splits.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    pulled = links.join(least, "a")
    return (pulled.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(pulled.select("a", F.col("least").alias("b")))
            .where("a != b").distinct())


def _push(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it, or to the node itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is its component's smallest node.

    Links are rewired to ever smaller neighbours until each component is a
    star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the component's size. Each round is checkpointed. An
    empty table of links gives an empty result; links with a null end and
    links of a node to itself are ignored.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                                     (F.col("a") != F.col("b")).alias("__apart"))
                        .where("__apart").drop("__apart").distinct())
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        links = cut_lineage(_pull(_push(links)))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
