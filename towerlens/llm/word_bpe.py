"""Byte-pair encoding and decoding with a word-level vocabulary.

A word is merged in a contiguous array: its parts and the rank of every
adjacent pair lie side by side, the smallest rank is looked up again and
again, its boundary deleted and the two neighbouring ranks refreshed. Long
words, for which that would take quadratic time, use a heap instead; both give
the same parts. Encoded words are remembered, since most occur often.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NEVER = 1 << 60
LONG_WORD = 200
CACHED_WORDS = 300_000
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file with byte-level symbols and an end-of-word suffix."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + suffix] for s in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in {**ids, **special}.items()}
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.words: dict[str, tuple[int, ...]] = {}

    def _rank(self, a: int, b: int) -> int:
        return self.merges.get((a, b), (NEVER,))[0]

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the pair of smallest rank, leftmost first, until none is left."""
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i:i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self._rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self._rank(parts[i], parts[i + 1])
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self._rank(a, b)) < NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := self._rank(parts[left], parts[right])) < NEVER:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        out: list[int] = []
        for part in self.cut_special.split(word):
            if part in self.special:
                out.append(self.special[part])
                continue
            # letter by letter, so that a final sigma is lower-cased like any other
            lower = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for piece in PIECES.findall(lower):
                data = piece.encode()
                out += self.merge([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]])
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text. No token spans white space, so words are encoded one by one."""
        out: list[int] = []
        for word in text.replace("\n", " ").split(" "):
            ids = self.words.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) < 64:
                    if len(self.words) >= CACHED_WORDS:
                        self.words.clear()
                    self.words[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens, special ones included, joined by spaces; the vocabulary file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def word_bpe(file: str) -> WordBpe:
    return WordBpe(file)


def token_ids(text: Column, file: str) -> Column:
    """Array of a text's token ids; null counts as empty."""
    @F.pandas_udf("array<int>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([word_bpe(file).encode(t or "") for t in batch])
    return of(text)


def decoded_text(ids: Column, file: str) -> Column:
    """The text of an array of token ids; null stays null."""
    @F.pandas_udf("string")
    def of(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in arrays:
            yield pd.Series([None if a is None else word_bpe(file).decode(a) for a in batch], dtype=object)
    return of(ids)


def token_digests(text: Column, file: str) -> Column:
    """Struct of a text's token count and of digests of its ids and of their decoding, without moving either."""
    @F.pandas_udf(DIGESTS)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = {i: str(i) for i in word_bpe(file).tokens}
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in texts:
            rows = []
            for t in batch:
                ids = word_bpe(file).encode(t or "")
                rows.append((len(ids), digest(" ".join(map(numbers.__getitem__, ids))), digest(word_bpe(file).decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return of(text)


def run_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of tokens and digests of the ids and of the decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (documents(spark, data_dir).select("doc_id", token_digests(F.col("text"), file).alias("t"))
            .select("doc_id", "t.*"))
