"""Packing documents into training sequences of bounded length.

Documents become token ids with an end token; only those longer than a
sequence are cut. Pieces are then packed by vector best fit: a bin has a
capacity of tokens, documents and attention cost (the sum of squared piece
lengths), and each piece, longest first, goes to the bin that can take it
under every capacity and that it leaves with the smallest weighted residual.
Pieces are dealt evenly to tasks, which pack them in slices of bounded size.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents
from towerlens.session import cut_lineage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
END_ID = 2
MAX_TOKENS = 1024
PIECES_PER_SLICE = 1 << 13
# Beyond so many slices, tasks pack several.
MAX_TASKS = 10_000
CACHED_WORDS = 400_000
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"


@lru_cache(maxsize=1)
def byte_encoder(ranks_file: str) -> Callable[[str], bytes]:
    """Encoder from text to unsigned 32-bit ids in the machine's byte order (little-endian on all usual ones), for a byte-level vocabulary of ranks.

    A token never spans a space that follows any and precedes a visible
    character, so texts are encoded word by word and words are remembered. The
    end-of-text string counts as its token; a text that has it is encoded whole.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
    words: dict[str, bytes] = {}
    cut = re.compile(r" (?=\S)")

    def encode(text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", encoding.encode(text, allowed_special="all")).tobytes()
        first, *rest = cut.split(text)
        out = [array("I", encoding.encode_ordinary(first)).tobytes()]
        for word in rest:
            ids = words.get(word)
            if ids is None:
                ids = array("I", encoding.encode_ordinary(" " + word)).tobytes()
                if len(word) < 64:
                    if len(words) >= CACHED_WORDS:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    return encode


def cut_pieces(ids: bytes, max_tokens: int, with_ids: bool = False) -> list[dict]:
    """Pieces of at most ``max_tokens`` ids; all but the first are full.

    ``with_ids`` adds the ids themselves, as unsigned little-endian numbers of 16 bits.
    """
    n = len(ids) // 4
    first = (n - 1) % max_tokens + 1
    edges = [0, *range(first, n + 1, max_tokens)]
    short = np.frombuffer(ids, "<u4").astype("<u2") if with_ids else None
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b]),
             "ids": short[a:b].tobytes() if with_ids else None} for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def token_pieces(text: Column, ranks_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> Column:
    """Array of a text's pieces (piece, start, length, ids_crc32, ids); a null text has the end token alone.

    ``ids`` is null unless ``with_ids``. The vocabulary must have fewer than 65,536 tokens for them.
    """
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf(PIECES)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = byte_encoder(ranks_file)
        for batch in texts:
            yield pd.Series([cut_pieces(encode(t or "") + end, max_tokens, with_ids) for t in batch])
    return of(text)


def best_fit(lengths: np.ndarray, max_tokens: int, max_docs: int, max_cost: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of pieces of the given lengths, each at most ``max_tokens``.

    Residual capacities are fractions of the whole; their weights in the norm
    are the shares of each capacity that all pieces together need, so the
    scarcest counts most.
    """
    n = len(lengths)
    capacity = np.array([max_tokens, max_docs, max_cost], dtype=float)
    needs = np.stack([lengths, np.ones(n), lengths.astype(float) ** 2], 1) / capacity
    weights = needs.sum(0) / max(needs.sum(), 1e-12)
    left = np.ones((3, max(n, 1)))
    bins, offsets, used = np.empty(n, np.int64), np.empty(n, np.int64), 0
    filled = np.zeros(max(n, 1), np.int64)
    open_bins = np.empty(max(n, 1), np.int64)
    n_open, least = 0, needs.min(0) - 1e-9 if n else None
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[i]
        now = open_bins[:n_open]
        after = left[:, :n_open] - need[:, None]
        fits = (after >= -1e-9).all(0)
        if fits.any():
            at = int(np.where(fits, weights @ (after * after), np.inf).argmin())
        else:
            at, open_bins[n_open], left[:, n_open], used = n_open, used, 1.0, used + 1
            n_open += 1
            now = open_bins[:n_open]
        b = now[at]
        bins[i], offsets[i] = b, filled[b]
        filled[b] += lengths[i]
        left[:, at] -= need
        if (left[:, at] < least).any():
            n_open -= 1
            open_bins[at], left[:, at] = open_bins[n_open], left[:, n_open]
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_docs: int | None = None, max_cost: int | None = None,
         per_slice: int = PIECES_PER_SLICE) -> DataFrame:
    """``pieces`` (with a long ``length`` of 1 to ``max_tokens``) with ``sequence_id`` and ``offset``.

    Without ``max_docs`` and ``max_cost`` only tokens bind. Sequences hold
    their pieces without gaps from offset 0. Slices of ``per_slice`` pieces or
    more are packed by themselves, so each leaves at most a few sequences part
    empty. Pieces come in an order of their own, so that a task that runs again
    after the loss of an executor packs them alike.
    Input columns with the names of results are replaced.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    tasks = min(MAX_TASKS, max(1, round(pieces.count() / per_slice)))
    limits = max_tokens, max_docs or max_tokens, max_cost or max_tokens ** 2

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def placed(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(rows)
            bins, offsets = best_fit(table["length"].to_numpy(), *limits)
            yield from (table.append_column("sequence_id", pa.array(bins + first))
                        .append_column("offset", pa.array(offsets)).to_batches(max_chunksize=10_000))
            first += len(bins)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held += [batch] if batch.num_rows else []
            # What is left after a slice is enough for another.
            while sum(b.num_rows for b in held) >= 2 * per_slice:
                table = pa.Table.from_batches(held)
                yield from placed(table.slice(0, per_slice).to_batches())
                held = table.slice(per_slice).to_batches()
        if held:
            yield from placed(held)

    key = F.xxhash64(*[name for name, kind in pieces.dtypes if "map<" not in kind])
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks).sortWithinPartitions(key, F.desc("length")).mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of every document: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``with_ids`` adds ``ids``, what a training job reads: the piece's token ids
    as unsigned little-endian numbers of 16 bits, to be placed at ``offset``.
    """
    pieces = (docs.select(F.col(id_col), F.explode(token_pieces(F.col(text_col), ranks_file, with_ids=with_ids)).alias("__p"))
              .select(id_col, "__p.*"))
    return pack(pieces if with_ids else pieces.drop("ids"))


def byte_ranks(folder: str | None = None) -> str:
    """File of byte-level ranks in the tokenizer folder, which TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, data_dir), byte_ranks())
