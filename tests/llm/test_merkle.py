import hashlib

import pytest
from pyspark.sql import functions as F

from towerlens.llm.merkle import check_documents, leaf_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, at):
    """Root of a list of digests, and the siblings of place ``at`` on the way: a plain loop."""
    siblings = []
    while len(nodes) > 1:
        start = at // 16 * 16
        siblings += [d for i, d in enumerate(nodes[start:start + 16], start) if i != at]
        nodes, at = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings


def brute_force(rows):
    """{id: (leaf, subroot, root, proof, folded root)} of (id, source, leaf, current)."""
    sources = {}
    for i, source, leaf, current in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        sources.setdefault(source, []).append((i, leaf, current))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {n: [leaf for _, leaf, _ in sources[n]] for n in names}
    subroots = [climb(leaves[n], 0)[0] for n in names]
    found = {}
    for k, name in enumerate(names):
        root, upper = climb(subroots, k)
        for at, (i, leaf, current) in enumerate(sources[name]):
            _, siblings = climb(leaves[name], at)
            changed, _ = climb([*leaves[name][:at], current, *leaves[name][at + 1:]], at)
            folded, _ = climb([*subroots[:k], changed, *subroots[k + 1:]], k)
            found[i] = (leaf, subroots[k], root, sha(*siblings, *upper), folded)
    return found


def made_up_leaves(sizes):
    """Leaves of sources with the given numbers of documents; every seventh document has changed."""
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((i * 37 % 10007, source, sha(str(i)), sha(str(i), "x" if i % 7 == 0 else "")))
            i += 1
    return rows


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_and_versions_match_a_plain_loop(spark, levels):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "Ä": 300, "\U0001F600": 2} | {f"s{k}": 1 + k for k in range(20)}
    rows = made_up_leaves(sizes)
    want = brute_force(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, current string")
    found = check_documents(leaves, most=levels).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id]
        assert r.verified == (r.folded_root == r.root) == (not r.copied)


def test_leaf_digest_tells_null_from_empty_and_fields_apart(spark):
    rows = spark.createDataFrame([(1, "ä", ""), (1, None, "ä"), (1, "", "ä"), (None, "1:", None)], "a long, b string, c string")
    assert [r[0] for r in rows.select(leaf_digest(["a", "b", "c"])).collect()] == [
        sha("1:1", "2:ä", "0:"), sha("1:1", "-", "2:ä"), sha("1:1", "0:", "2:ä"), sha("-", "2:1:", "-")]


def test_odd_rows(odd_rows):
    rows = odd_rows.withColumns({c: F.lit("mine") for c in ("root", "copied", "id", "lang")}).withColumn("n_chars", F.lit(1))
    leaves = rows.withColumn("leaf", leaf_digest()).withColumn("current", F.when(F.col("doc_id") != 6, F.col("leaf")))
    found = check_documents(leaves).collect()
    assert len(found) == odd_rows.count() and len({r.root for r in found}) == 1
    assert {r.doc_id for r in found if not r.verified} == {None, 6}
    assert check_documents(leaves.limit(0)).count() == 0


def test_one_document_is_its_own_root(spark):
    rows = spark.createDataFrame([(1, "a", "x", "x")], "doc_id long, source string, leaf string, current string")
    assert tuple(check_documents(rows).first())[:7] == (1, "x", "x", "x", sha(), "x", True)
    found = check_documents(rows.withColumn("current", F.lit("y"))).first()
    assert (found.folded_root, found.verified, found.copied) == ("y", False, ["y"])
