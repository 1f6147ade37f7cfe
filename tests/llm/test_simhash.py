import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from towerlens.llm.components import components
from towerlens.llm.simhash import drop_near_copies, fingerprint, near_groups, near_links, run_simhash_groups, simhash


def plain_fingerprint(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows, max_bits):
    """Smallest id of every row's group, comparing all pairs."""
    home = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= max_bits and home[i] != home[j]:
                home = [home[j] if h == home[i] else h for h in home]
    return [min((rows[j][0] for j in range(len(rows)) if home[j] == h and rows[j][0] is not None), default=None) for h in home]


def test_fingerprint_matches_definition():
    for text in ("", None, "One", "one Two", "a b c a b c a b c", "ÄB  x y\x0bz", "w " * 70_000):
        assert fingerprint(text.encode() if text else None, 3) == plain_fingerprint(text, 3)


def test_groups_match_all_pairs(spark, data_root):
    import os
    found = run_simhash_groups(spark, os.path.join(data_root, "sf0.001")).collect()
    rows = [(r.doc_id, int(r.fingerprint, 16)) for r in found]
    assert [r.component_id for r in found] == groups_by_hand(rows, 2)
    assert len({r.component_id for r in found}) < len(found)


def test_dense_and_split_subtries(spark, monkeypatch):
    from towerlens.llm import simhash as module
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    values = {base ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for _ in range(250)}
    rows = [(i, v) for i, v in enumerate(sorted(values))]
    df = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in rows], "doc_id long, print long")
    want = groups_by_hand(rows, 2)
    for size in (1 << 16, 3):
        monkeypatch.setattr(module, "SUBTRIE_SIZE", size)
        got = {r.doc_id: r.component_id for r in near_groups(df, 2).collect()}
        assert [got[i] for i, _ in rows] == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(201)}
    assert components(links.limit(0)).count() == 0
    assert near_links(spark.createDataFrame([], "print long"), 2).count() == 0


def test_odd_rows_keep_one_of_each_group(odd_rows):
    kept = sorted((r.doc_id, r.kept) for r in drop_near_copies(odd_rows).collect())
    assert [i for i, _ in kept] == [1, 3, 6, 7, 8]
    marked = near_groups(odd_rows.withColumn("print", simhash(F.col("text"))).withColumn("component_id", F.lit("x")))
    assert marked.count() == 11
