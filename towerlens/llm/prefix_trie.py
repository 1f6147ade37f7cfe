"""Trie of the prefixes that conversations share, for batching and for reusing a model's cached state.

Conversations are dealt into shards of neighbouring ids. A shard is indexed
vertically: for every (position, turn) a bitmap of the conversations that have
this turn there. Starting with all conversations, the members of a prefix are
intersected with the bitmaps of the next position, depth first, which yields the
longer prefixes with their members; those that end at a prefix form its end
list. Prefixes have the same 128-bit key in all shards, so the shards' tries are
joined by key: a prefix is owned by the shard with its smallest conversation,
and every shard adds up what it owns below each prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.session import cut_lineage

# A shard is closed at so many conversations or turns: it bounds the bitmaps of a task.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
ROOT = bytes(16)
LOCAL = ("shard long, place int, parent int, depth int, node binary, conv long, members long, last_bytes long,"
         " childless boolean, ends string")


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from rows of (conv_id, turn, role, text).

    Turns are ordered by number (null first), then role and text; null roles
    and texts are empty. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(
        F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))


def _turn_keys(messages: Column) -> Column:
    """Per turn, a 128-bit key of role and text, and the bytes of the text."""
    def key(m: Column) -> Column:
        role, text = F.coalesce(m["role"], F.lit("")), F.coalesce(m["text"], F.lit(""))
        whole = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
        return F.struct(F.unhex(F.substring(whole, 1, 32)).alias("key"), F.octet_length(text).alias("size"))
    return F.transform(F.coalesce(messages, F.array().cast("array<struct<role:string,text:string>>")), key)


def shard_trie(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Prefixes of one shard, parents before children: the columns of ``LOCAL`` without the shard.

    ``ids`` ascend; ``turns`` has the (key, bytes) of each conversation's turns.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for member, own in enumerate(turns):
        bit = 1 << member
        ending[len(own)] = ending.get(len(own), 0) | bit
        for at in enumerate(key for key, _ in own):
            postings[at] = postings.get(at, 0) | bit
    stack = [((1 << len(ids)) - 1, 0, -1, ROOT, 0)]
    place = 0
    while stack:
        members, depth, parent, node, size = stack.pop()
        ends = members & ending.get(depth, 0)
        going_on = members ^ ends
        yield (place, parent, depth, node, ids[_lowest(members)], members.bit_count(), size, not going_on,
               ",".join(str(ids[m]) for m in _members(ends)))
        while going_on:
            key, last = turns[_lowest(going_on)][depth]
            child = going_on & postings[depth, key]
            going_on ^= child
            stack.append((child, depth + 1, place, hashlib.blake2b(node + key, digest_size=16).digest(), last))
        place += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_tries(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in LOCAL.split(", ")]
    shard = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv, own in zip(batch["conv"], batch["turns"]):
            if ids and (len(ids) == SHARD_CONVERSATIONS or held + len(own) > SHARD_TURNS):
                yield pd.DataFrame([(shard, *row) for row in shard_trie(ids, turns)], columns=names)
                shard, ids, turns, held = shard + 1, [], [], 0
            ids.append(conv)
            turns.append([(t["key"], t["size"]) for t in own])
            held += len(own)
    if ids:
        yield pd.DataFrame([(shard, *row) for row in shard_trie(ids, turns)], columns=names)


def _sum_owned(rows: pd.DataFrame) -> pd.DataFrame:
    """Per prefix of a shard: children, leaves and saved bytes among the prefixes below that the shard owns."""
    rows = rows.sort_values("place").reset_index(drop=True)
    owned = rows["owner"] == rows["shard"]
    parents = rows["parent"].tolist()
    children = [0] * len(rows)
    leaves = (owned & rows["is_leaf"]).astype("int64").tolist()
    saved = ((rows["n_convs"] - 1) * rows["last_bytes"] * owned).tolist()
    own = owned.tolist()
    for i in range(len(rows) - 1, 0, -1):
        children[parents[i]] += own[i]
        leaves[parents[i]] += leaves[i]
        saved[parents[i]] += saved[i]
    first = rows["first_conv"].tolist()
    above = [first[p] if p >= 0 else None for p in parents]
    return rows[["node", "conv", "first_conv", "depth", "n_convs", "ends"]].assign(
        parent_conv=pd.array(above, dtype="Int64"), n_children=children, n_leaves=leaves, saved=saved)


def _join_shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per prefix from rows sorted by prefix and shard. End lists are hashed as they pass by."""
    names = ["prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    node, digest, fixed, sums = None, None, None, None
    row = lambda: (node, *fixed, *sums, digest.hexdigest())
    for batch in batches:
        done = []
        batch["parent_conv"] = batch["parent_conv"].astype("Int64").astype(object).where(batch["parent_conv"].notna(), None)
        for r in batch.itertuples(index=False):
            if r.node != node:
                if node is not None:
                    done.append(row())
                node, digest, ended, sums = r.node, hashlib.sha256(), False, [0, 0, 0]
                fixed = (r.first_conv, r.depth, r.parent_conv, r.n_convs)
            if r.ends:
                digest.update(("," + r.ends if ended else r.ends).encode())
                ended = True
            sums = [sums[0] + r.n_children, sums[1] + r.n_leaves, sums[2] + r.saved]
        yield _typed(done, names)
    if node is not None:
        yield _typed([row()], names)


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"parent_conv_id": "Int64"})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of ``conversations`` (conv_id, messages), the empty prefix included.

    Two turns are the same if role and text are. ``conv_id`` is the smallest
    conversation that starts with the prefix, ``parent_conv_id`` that of the
    prefix one turn shorter, ``n_convs`` the number of such conversations,
    ``n_children`` the prefixes one turn longer, ``n_leaves`` the prefixes
    without children from here on down. ``saved_tokens`` counts the bytes of
    last texts that need no second look if each prefix is worked on once, from
    here on down. ``ends_sha256`` digests the ids of the conversations that end
    here. ``prefix`` is a key of the prefix.

    Null roles and texts are empty, null messages mean no turns. Rows that
    repeat an id are conversations of their own. Those without an id are left
    out, as nothing could refer to them. Other columns are ignored; an empty
    table has no prefixes.
    """
    keyed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), _turn_keys(F.col("messages")).alias("turns"))
    local = cut_lineage(keyed.repartitionByRange("conv").sortWithinPartitions("conv").mapInPandas(_shard_tries, LOCAL))
    everywhere = Window.partitionBy("node")
    known = local.withColumns({
        "first": F.min(F.struct("conv", "shard")).over(everywhere), "n_convs": F.sum("members").over(everywhere),
        "is_leaf": F.every("childless").over(everywhere)})
    known = known.select("shard", "place", "parent", "depth", "node", "conv", "last_bytes", "ends", "n_convs", "is_leaf",
                         F.col("first.conv").alias("first_conv"), F.col("first.shard").alias("owner"))
    parts = known.groupBy("shard").applyInPandas(
        _sum_owned, "node binary, conv long, first_conv long, depth int, n_convs long, ends string, parent_conv long,"
                    " n_children long, n_leaves long, saved long")
    return parts.repartition("node").sortWithinPartitions("node", "conv").mapInPandas(
        _join_shards, "prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,"
                      " n_leaves long, saved_tokens long, ends_sha256 string")
