"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits; each is the majority vote of the hashes of the
document's word shingles. Fingerprints within ``max_bits`` of each other are
linked, and documents connected by links form a group.

The links come from a self-join of the binary trie of all distinct
fingerprints: pairs of nodes go down together, differing bits add up, and a
pair is given up as soon as they exceed ``max_bits``. To spread the trie over
tasks, the 64 bits are cut into ``max_bits + 1`` blocks. Two fingerprints that
close agree on at least one block, so with that block rotated to the front
they lie in one subtrie, and each subtrie is joined with itself in one task.
Subtries with very many fingerprints are dealt out further, as pairs of the
nodes that lie a few levels deeper.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.components import components
from towerlens.llm.corpus import documents, row_key
from towerlens.session import cut_lineage

BITS = 64
HASH_SEED = 42
# Subtries with more fingerprints than this are dealt out by their next SPLIT_LEVELS bits.
SUBTRIE_SIZE = 1 << 16
SPLIT_LEVELS = 10
# Node pairs and shingles that one step holds in memory.
STEP = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Unsigned fingerprint of one text; 0 for a text without words.

    A bit is 1 if it is set in over half of the shingle hashes. Letters A-Z
    are lower-cased, shingles count as often as they occur, and a text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), STEP):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + STEP], ends[at:at + STEP])],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long (its bits read as a signed number)."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))
    return of(text.cast("binary"))


def trie_links(values: np.ndarray, split: int, spent: int, top: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between distinct unsigned values that differ in at most ``max_bits`` bits.

    ``values`` are sorted, so a trie node is a range of them. With ``split``
    0 the range is joined with itself; else the values before ``split`` are
    joined with those from it on, and ``spent`` bits already differ. Bits from
    ``top`` down are compared. Returns positions (value, root): every value
    that has a link points to the first value of its connected set, so that
    dense sets give no more links than values.
    """
    n = len(values)
    root = np.arange(n)
    ones: dict[int, np.ndarray] = {}

    def merge(u: np.ndarray, v: np.ndarray) -> None:
        while True:
            a, b = root[u], root[v]
            apart = a != b
            if not apart.any():
                return
            u, v, a, b = u[apart], v[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root[:] = up

    first = [0, split, split, n] if split else [0, n, 0, n]
    todo = [(top, np.array([[*first, spent]], dtype=np.int64))]
    while todo:
        bit, pairs = todo.pop()
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        u, v = pairs[single, 0], pairs[single, 2]
        below = np.uint64((1 << (bit + 1)) - 1)
        near = pairs[single, 4] + np.bitwise_count((values[u] ^ values[v]) & below) <= max_bits
        merge(u[near], v[near])
        pairs = pairs[~single]
        if bit < 0 or not len(pairs):
            merge(pairs[:, 0], pairs[:, 2])
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        count = ones[bit]
        a0, a2, b0, b2, err = pairs.T
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        same = a0 == b0
        down = np.concatenate([
            np.stack([a0, a1, b0, b1, err], 1),
            np.stack([a1, a2, b1, b2, err], 1),
            np.stack([a0, a1, b1, b2, err + 1], 1),
            np.stack([a1, a2, b0, b1, err + 1], 1)[~same],
        ])
        one_value = (down[:, 0] == down[:, 2]) & (down[:, 1] - down[:, 0] == 1)
        down = down[(down[:, 1] > down[:, 0]) & (down[:, 3] > down[:, 2]) & (down[:, 4] <= max_bits) & ~one_value]
        todo += [(bit - 1, down[at:at + STEP]) for at in range(0, len(down), STEP)]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all values of the long column ``print`` within ``max_bits`` bits of each other.

    ``prints`` has distinct values. Values that only a chain of links connects
    in the result may be close themselves; no connection is lost.
    """
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    value = F.col("print")
    turned = F.array(*[
        F.struct(F.lit(lo).alias("turn"), F.lit(hi - lo).alias("width"),
                 (value if lo == 0 else
                  F.shiftleft(value, lo).bitwiseOR(F.shiftrightunsigned(value, BITS - lo))).alias("value"))
        for lo, hi in zip(edges, edges[1:])])
    rows = (prints.where(value.isNotNull()).select(F.explode(turned).alias("t")).select("t.*")
            .withColumn("block", F.expr(f"shiftrightunsigned(value, {BITS} - width)")))
    shared = rows.groupBy("turn", "block").count().where("count > 1")
    masks = [sum(1 << b for b in bits) for k in range(max_bits + 1) for bits in combinations(range(SPLIT_LEVELS), k)]
    node = F.expr(f"cast(shiftrightunsigned(value, {BITS - SPLIT_LEVELS} - width) & {(1 << SPLIT_LEVELS) - 1} as int)")
    large = F.col("count") > SUBTRIE_SIZE
    subtries = (rows.join(shared, ["turn", "block"])
                .withColumn("node", F.when(large, node).otherwise(0))
                .withColumn("mask", F.explode(F.when(large, F.array(*map(F.lit, masks))).otherwise(F.array(F.lit(0)))))
                .groupBy("turn", "width", "block", F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("low"), "mask")
                .agg(F.collect_list("value").alias("values")).where(F.size("values") > 1))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for turn, width, mask, found in zip(batch["turn"], batch["width"], batch["mask"], batch["values"]):
                values = np.sort(np.asarray(found, dtype=np.int64).view(np.uint64))
                split, top = 0, BITS - width - 1
                if mask:
                    top -= SPLIT_LEVELS
                    high = values >> np.uint64(top + 1)
                    split = int(np.searchsorted(high, high[0], side="right"))
                    if split == len(values):
                        continue
                one, other = trie_links(values, split, int(mask).bit_count(), top, max_bits)
                back = np.uint64(turn)
                plain = values if turn == 0 else (values >> back) | (values << np.uint64(BITS - turn))
                yield pd.DataFrame({"a": plain[one].view(np.int64), "b": plain[other].view(np.int64)})

    return subtries.mapInPandas(join, "a long, b long")


def _named_prints(signatures: DataFrame, max_bits: int, id_col: str) -> DataFrame:
    """(print, component_root, component_id) for every fingerprint of ``signatures``."""
    classes = signatures.groupBy("print").agg(F.min(id_col).alias("least"))
    roots = components(near_links(classes.select("print"), max_bits))
    rooted = (classes.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "least", F.coalesce("root", "print").alias("component_root")))
    first = rooted.groupBy("component_root").agg(F.min("least").alias("component_id"))
    return rooted.join(first, "component_root").select("print", "component_root", "component_id")


def near_groups(signatures: DataFrame, max_bits: int = 2, id_col: str = "doc_id") -> DataFrame:
    """``signatures`` (``id_col``, long ``print``, further columns) with ``component_root`` and ``component_id``.

    ``component_id`` is the smallest id among the rows that links of at most
    ``max_bits`` differing bits reach, the row itself included, and
    ``component_root`` a fingerprint that names the group. Rows with equal
    fingerprints are linked. Null ids are passed over; a group that has no
    other id gets null. Input columns with the names of results are replaced.
    """
    signatures = signatures.drop("component_root", "component_id")
    return signatures.join(_named_prints(signatures, max_bits, id_col), "print")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Only narrow rows (id, key, fingerprint) are grouped; whole texts move once,
    in the join that keeps the chosen rows. Rows that repeat id and text count
    as one. Texts without words, null ones included, form one group.
    """
    signatures = cut_lineage(docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                                         simhash(F.col(text_col), shingle).alias("print")))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = (near_groups(signatures, max_bits, "id").groupBy("component_root").agg(first.alias("first"))
            .select(F.col("first.row").alias("__row")))
    return (docs.withColumn("__row", row_key(id_col, text_col))
            .join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns))


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint of 3-word shingles and its group at 2 differing bits."""
    signatures = cut_lineage(documents(spark, data_dir).select("doc_id", simhash(F.col("text"), 3).alias("print")))
    return near_groups(signatures, 2).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
