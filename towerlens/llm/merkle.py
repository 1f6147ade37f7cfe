"""Dataset manifest: a persistent Merkle tree over the documents of every source.

A leaf is the digest of one document. Within a source, leaves ascend by id and
every 16 neighbours form a node, level by level, up to the source's root; the
roots of all sources form a tree of their own. One root so stands for the whole
dataset, and a document is checked with the siblings along its path.

The tree is persistent: a changed document makes a version that copies only the
nodes on its path and shares all others. The tree is cut into aligned blocks of
4,096 leaves. Blocks are digested first, and their digests are the leaves of
the next tree, until one remains. A block that knows the path above it can
finish the versions of its own documents up to the root, so that no task ever
sees more than one block, however large the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.session import cut_lineage

FANOUT = 16
# A task works on aligned blocks of 16^3 leaves.
BLOCK_LEVELS = 3
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The siblings of a block up to its root: per level its place in the run and the run's digests.
PATH = "array<struct<at:int,run:array<string>>>"


def leaf_digest(columns: Sequence[str | Column] = LEAF_FIELDS) -> Column:
    """SHA-256 of the fields of a row, each as its length in bytes and its value; ``-`` stands for null."""
    def field(c: str | Column) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves: Sequence[str], height: int) -> list[list[str]]:
    """The nodes of ``height`` levels above ``leaves``, the leaves first."""
    found = [list(leaves)]
    for _ in range(height):
        below = found[-1]
        found.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def path_of(tree: list[list[str]], at: int) -> list[tuple[int, list[str]]]:
    """(place in the run, digests of the run) of leaf ``at`` and of its ancestors below the top level."""
    found = []
    for level in tree[:-1]:
        start = at - at % FANOUT
        found.append((at - start, level[start:start + FANOUT]))
        at //= FANOUT
    return found


def copy_path(leaf: str, path: Sequence[tuple[int, Sequence[str]]]) -> list[str]:
    """New ancestors, lowest first, of a version in which one leaf is ``leaf``; all other nodes are shared."""
    copied = []
    for at, run in path:
        leaf = digest([*run[:at], leaf, *run[at + 1:]])
        copied.append(leaf)
    return copied


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``__index``, their place (from 0) in the order of their tree, and the tree's size ``__size``.

    Rows are dealt out by ranges, so a tree may span any number of tasks; only
    the number of rows per tree and range is summed across them.
    """
    placed = cut_lineage(rows.repartitionByRange(tree, *order).withColumn("__range", F.spark_partition_id()))
    counts = placed.groupBy(tree, "__range").agg(F.count(F.lit(1)).alias("__n"))
    of_tree = Window.partitionBy(tree)
    before = of_tree.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(tree, "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
                           F.sum("__n").over(of_tree).alias("__size"))
    place = F.row_number().over(Window.partitionBy(tree, "__range").orderBy(*order)) - 1
    return (placed.withColumn("__place", place).join(starts, [tree, "__range"])
            .withColumn("__index", F.col("__start") + F.col("__place")).drop("__range", "__start", "__place"))


def _in_block(size: int, most: int) -> int:
    """Levels that a block of a tree with ``size`` leaves has: fewer than ``most`` if one node remains earlier."""
    height = 0
    while height < most and FANOUT ** height < size:
        height += 1
    return height


def _by_block(nodes: DataFrame, most: int):
    return nodes.withColumn("__block", F.floor(F.col("__index") / FANOUT ** most)).groupBy("__tree", "__block")


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of every block of ``nodes`` (__tree, __index, __size, __digest), as nodes of the next tree."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["__size"].iloc[0])
        leaves = rows.sort_values("__index")["__digest"]
        return pd.DataFrame({"__tree": [key[0]], "__index": [key[1]], "__size": [-(-size // FANOUT ** most)],
                             "__digest": [levels(leaves, _in_block(size, most))[-1][0]]})

    return _by_block(nodes.select("__tree", "__index", "__size", "__digest"), most).applyInPandas(
        top, "__tree string, __index long, __size long, __digest string")


def _paths(nodes: DataFrame, most: int) -> DataFrame:
    """(__tree, __index, __path, __root) of every node: the siblings up to the root of its tree, and the root."""
    above = _above(nodes, most)

    def climb(key: tuple, rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__index")
        tree = levels(rows["__digest"], _in_block(int(rows["__size"].iloc[0]), most))
        rest = [(step["at"], list(step["run"])) for step in up["__path"].iloc[0]]
        paths = [[{"at": at, "run": run} for at, run in [*path_of(tree, i), *rest]] for i in range(len(rows))]
        return pd.DataFrame({"__tree": key[0], "__index": rows["__index"], "__path": paths, "__root": up["__root"].iloc[0]})

    return cut_lineage(_by_block(nodes, most).cogroup(above.groupBy("__tree", "__index"))
                       .applyInPandas(climb, f"__tree string, __index long, __path {PATH}, __root string"))


def _above(nodes: DataFrame, most: int) -> DataFrame:
    """(__tree, __index, __path, __root) of every block of ``nodes``."""
    blocks = cut_lineage(_blocks(nodes, most))
    if blocks.where("__size > 1").isEmpty():
        return blocks.select("__tree", "__index", F.array().cast(PATH).alias("__path"), F.col("__digest").alias("__root"))
    return _paths(blocks, most)


def check_documents(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    most: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest and fold every document's current digest into it.

    ``leaves`` has ``leaf``, the digest that the manifest records, and
    ``current``, the digest of the document as found now. Returned are the id,
    ``leaf``, ``subroot`` (root of the source) and ``root``, ``proof_sha256``
    (digest of all siblings on the path, from left to right and upwards),
    ``folded_root`` and ``verified``. ``copied`` lists the nodes of the version
    that a changed document makes, from its parent to the root; it is empty
    for an unchanged one, whose version is the manifest itself.

    Null ids come first within a source, the null source comes before all
    others, and rows with one id are ordered by digest. A task works on blocks
    of ``most`` levels, which changes no result. A null ``current``
    (a lost document) counts as an empty digest and isn't verified. Other
    columns are ignored; an empty table gives an empty result.
    """
    # An empty key is the null source: it sorts first, and no other key is empty.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit(""))
    rows = leaves.select(tree.alias("__tree"), F.col(id_col).alias("__id"), F.col("leaf").alias("__digest"),
                         F.coalesce("current", F.lit("")).alias("__current"))
    nodes = cut_lineage(numbered(rows, "__tree", ["__id", "__digest", "__current"]))
    above = cut_lineage(_above(nodes, most))
    subroots = above.where("__index = 0").select(F.lit("").alias("__tree"), F.col("__tree").alias("__name"),
                                                 F.col("__root").alias("__digest"))
    sources = cut_lineage(numbered(subroots, "__tree", ["__name"]))
    upper = _paths(sources, most).select("__index", F.col("__path").alias("__upper"), F.col("__root").alias("__top"))
    of_source = sources.select("__name", "__index").join(upper, "__index").drop("__index")
    up = above.join(of_source, F.col("__tree") == F.col("__name")).drop("__name")

    def fold(key: tuple, rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__index")
        tree = levels(rows["__digest"], _in_block(int(rows["__size"].iloc[0]), most))
        up = up.iloc[0]
        rest = [(step["at"], list(step["run"])) for step in [*up["__path"], *up["__upper"]]]
        rest_siblings = "".join("".join([*run[:at], *run[at + 1:]]) for at, run in rest)
        proofs, copies = [], []
        for i, (leaf, current) in enumerate(zip(rows["__digest"], rows["__current"])):
            path = path_of(tree, i)
            proofs.append(digest([*(d for at, run in path for k, d in enumerate(run) if k != at), rest_siblings]))
            copies.append([] if leaf == current else copy_path(current, [*path, *rest]) or [current])
        folded = [copied[-1] if copied else up["__top"] for copied in copies]
        return pd.DataFrame({"id": rows["__id"], "leaf": rows["__digest"], "subroot": up["__root"], "root": up["__top"],
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == up["__top"] for f in folded],
                             "copied": copies})

    kind = leaves.schema[id_col].dataType.simpleString()
    found = _by_block(nodes, most).cogroup(up.groupBy("__tree", "__index")).applyInPandas(
        fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string,"
              " verified boolean, copied array<string>")
    return found.withColumnRenamed("id", id_col)
