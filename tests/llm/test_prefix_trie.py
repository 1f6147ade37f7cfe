import hashlib
import random

from pyspark.sql import functions as F

from towerlens.llm import prefix_trie as module
from towerlens.llm.prefix_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, messages array<struct<role:string,text:string>>"


def brute_force(conversations):
    """The rows of the trie, from a dictionary of all prefixes."""
    members = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    ends = {}
    for conv, turns in conversations:
        ends.setdefault(tuple(turns), []).append(conv)

    def below(p):
        found = [below(q) for q in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        return sum(n for n, _ in found) or 1, own + sum(s for _, s in found)

    return sorted((min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), len(children[p]), *below(p),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p in members)


def rows_of(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in trie.collect())


def made_up(n, seed=3):
    """Conversations made up for the tests: few different turns, so that many beginnings are shared."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "a", "ä", "b" * 40]))
    return [(i * 3, [turn() for _ in range(draw.choice([0, 0, 1, 2, 3, 5]))]) for i in range(n)]


def test_trie_matches_brute_force(spark):
    conversations = made_up(300)
    assert rows_of(prefix_trie(spark.createDataFrame(conversations, SCHEMA))) == brute_force(conversations)


def test_small_shards_change_nothing():
    conversations = made_up(50)
    turns = [[(f"{r}:{t}".encode(), len(t.encode())) for r, t in own] for _, own in conversations]
    whole = list(module.shard_trie([c for c, _ in conversations], turns))
    want = [r[:5] for r in brute_force(conversations)]
    assert sorted((r[4], r[2], r[5]) for r in whole) == [(c, d, n) for c, d, _, n, _ in want]


def test_many_shards(spark):
    # More conversations than a shard holds, a third of them copies.
    rows = [(i, [("user", "hi" if i % 3 == 0 else str(i))]) for i in range(2 * module.SHARD_CONVERSATIONS + 5)]
    found = {(r.depth, r.conv_id): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    hot = [i for i, _ in rows if i % 3 == 0]
    assert len(found) == len(rows) - len(hot) + 2
    assert (found[1, 0].n_convs, found[1, 0].saved_tokens) == (len(hot), 2 * (len(hot) - 1))
    assert found[1, 0].ends_sha256 == hashlib.sha256(",".join(map(str, hot)).encode()).hexdigest()
    assert (found[0, 0].n_children, found[0, 0].n_leaves) == (len(found) - 1, len(found) - 1)


def test_long_conversation(spark):
    turns = [("user", str(i % 2)) for i in range(5000)]
    found = prefix_trie(spark.createDataFrame([(1, turns), (2, turns[:4000])], SCHEMA))
    assert found.count() == 5001
    assert found.where("depth = 0").first().saved_tokens == 4000


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, None, None, None, 1), (1, 0, "user", "a", 2), (1, 0, "user", "a", 3), (2, None, "", "", 4), (None, 0, "user", "x", 5),
         (2, 7, "user", "a", 6)], "conv_id long, turn int, role string, text string, node int")
    conversations = gather_turns(rows).withColumn("shard", F.lit("mine"))
    assert [r[1:] for r in rows_of(prefix_trie(conversations))] == [
        (0, -1, 2, 1, 1, 1, hashlib.sha256(b"").hexdigest()), (1, 1, 2, 1, 1, 1, hashlib.sha256(b"").hexdigest()),
        (2, 1, 2, 1, 1, 1, hashlib.sha256(b"2").hexdigest()), (3, 1, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())]
    no_turns = spark.createDataFrame([(4, None), (4, []), (9, None)], SCHEMA)
    assert rows_of(prefix_trie(no_turns)) == [(4, 0, -1, 3, 0, 1, 0, hashlib.sha256(b"4,4,9").hexdigest())]
    assert prefix_trie(conversations.limit(0)).count() == 0
