"""Passages that occur more than once in a corpus, found by seed and extend.

Seeds are winnowed anchors: of all short word sequences in a window, the one
with the smallest hash. Equal passages have equal anchors, so places meet by
their anchors, and an anchor that occurs once ends the search there. Around an
anchor lies the span of all windows that have chosen it. Where all places of an
anchor have the same span, the match extends over it both ways and the span is
compared as a whole; elsewhere the match ends within it, which its windows tell
one by one. Overlapping matches join to the maximal repeat.

Spans and windows are compared by 128-bit hashes and counted, never paired. Of
places that are alike within a batch, one stands for all when places of
different batches meet, so a passage that a third of all documents share is no
burden for any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents, row_key
from towerlens.session import cut_lineage

MIN_WORDS = 35
ANCHOR_WORDS = 8
# Bits of each broadcast bitmap of anchors (16 MiB). Anchors that share a bit with
# a repeated one are compared for nothing; results stay the same.
FILTER_BITS = 1 << 27
# Odd multipliers of the two rolling hashes; being odd, they have inverses.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
CACHED_WORDS = 1 << 20


class Hasher:
    """Two 64-bit hashes of word sequences, each in constant time from prefix sums over the hashes of the words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.values = np.empty((2, 1 << 12), np.uint64)
        self.powers = self.inverses = np.ones((2, 1), np.uint64)

    def _number(self, word: bytes) -> int:
        """Place of a new word in the table of hashes."""
        n = self.known[word] = len(self.known)
        if n == self.values.shape[1]:
            self.values = np.concatenate([self.values, np.empty_like(self.values)], 1)
        whole = xxhash.xxh3_128_intdigest(word)
        self.values[:, n] = whole >> 64, whole & 0xFFFFFFFFFFFFFFFF
        return n

    def _grow(self, n: int) -> None:
        if self.powers.shape[1] < n:
            steps = np.ones((2, max(n, 2 * self.powers.shape[1])), np.uint64)
            steps[:, 1:] = np.array([BASES], np.uint64).T
            self.powers = np.cumprod(steps, axis=1, dtype=np.uint64)
            steps[:, 1:] = np.array([[pow(b, -1, 1 << 64) for b in BASES]], np.uint64).T
            self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)

    def prepare(self, text: bytes | None) -> np.ndarray:
        """Prefix sums over the words of a text, for both hashes."""
        words = (text or b"").split()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        get = self.known.get
        places = [at if (at := get(w)) is not None else self._number(w) for w in words]
        self._grow(len(words) + 1)
        sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(self.values[:, places] * self.powers[:, :len(words)], axis=1, out=sums[:, 1:])
        return sums

    def sequences(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        """One of the two hashes for the words from ``first`` up to ``end``."""
        h = (sums[which, end] - sums[which, first]) * self.inverses[which, first]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))

    def anchors(self, sums: np.ndarray, min_words: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the anchors, and the first window and the number of windows that have chosen each."""
        at = np.arange(max(0, sums.shape[1] - k))
        grams, span = self.sequences(sums, at, at + k, 0), min_words - k + 1
        if len(grams) < span:
            return grams[:0], at[:0], at[:0]
        windows = np.lib.stride_tricks.sliding_window_view(grams, span)
        chosen = np.concatenate([windows[at:at + (1 << 16)].argmin(1) for at in range(0, len(windows), 1 << 16)])
        chosen += np.arange(len(chosen))
        # choices never move back, so equal ones are neighbours
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        return grams[chosen[first]], first, np.diff(first, append=len(chosen))


def _bitmap(slots: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the bits of the column ``slot`` set."""
    parts = (slots.groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros(-(-FILTER_BITS // 32768) * 4096, np.uint8)
    for part, bits in parts:
        bitmap[4096 * (part - 1):][:4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _repeated_anchors(texts: DataFrame, min_words: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the anchors that occur twice or more: those whose spans are all alike, and the others."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = [(np.empty(0, np.uint64),) * 2]
            for text in batch["text"]:
                sums = hasher.prepare(text.as_py())
                hashes, first, n = hasher.anchors(sums, min_words, k)
                found.append((hashes, hasher.sequences(sums, first, first + n - 1 + min_words, 1)))
            yield pa.record_batch([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], ["anchor", "span"])

    slot = F.pmod("anchor", F.lit(FILTER_BITS)) + 1
    often = (texts.select("text").mapInArrow(anchors, "anchor long, span long").groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("least"), F.max("span").alias("most")).where("n > 1")
             .select(slot.alias("slot"), (F.col("least") == F.col("most")).alias("alike")))
    often = cut_lineage(often)
    return _bitmap(often.where("alike")), _bitmap(often.where("not alike"))


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(row, runs): where repeated windows of ``min_words`` words start, as first word and number of windows.

    ``docs`` has ``row``, a long key that equal rows share, and ``text`` as
    binary. A window is repeated if its words occur at another place of any
    text, the same one included. Rows without such windows are left out.
    However often a row is repeated, its runs are listed once.
    """
    marks = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, min_words, anchor_words))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            found = []
            for row, text in zip(batch["row"].to_numpy(), batch["text"]):
                sums = hasher.prepare(text.as_py())
                anchors, first, n = hasher.anchors(sums, min_words, anchor_words)
                slots = np.mod(anchors.view(np.int64), FILTER_BITS)
                alike, other = (bits[slots // 8] >> (slots % 8).astype(np.uint8) & 1 == 1 for bits in marks.value)
                alike &= ~other
                if not (alike.any() or other.any()):
                    continue
                # all windows of the spans that differ, one by one
                inner = np.repeat(first[other] - np.cumsum(n[other]) + n[other], n[other]) + np.arange(n[other].sum())
                start, size = np.append(first[alike], inner), np.append(n[alike], np.ones(len(inner), np.int64))
                keys = [hasher.sequences(sums, start, start + size - 1 + min_words, which).view(np.int64) for which in (0, 1)]
                found.append((np.full(len(start), row), start.astype(np.int32), size.astype(np.int32), *keys))
            if found:
                row, start, size, a, b = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((b, a))
                same = np.concatenate([[False], (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])])
                again, weight = order[same], np.ones(len(row), np.int32)
                # The first of equal places counts for two; the others are known to repeat and go by themselves.
                weight[order[:-1][same[1:]]] = weight[again] = 2
                a[again], b[again] = row[again], start[again]
                yield pa.record_batch(list(map(pa.array, (row, start, size, a, b, weight))), ["row", "start", "size", "a", "b", "weight"])

    places = docs.select("row", "text").mapInArrow(extend, "row long, start int, size int, a long, b long, weight int")
    seen = F.sum("weight").over(Window.partitionBy("a", "b"))
    return (places.withColumn("seen", seen).where("seen > 1")
            .groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("runs")))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Every word that a repeated window covers is removed, at all its places;
    the words that stay are joined by one space. Null and empty texts have no
    words and give an empty text. Input columns with the names of results are
    replaced.
    """
    docs = docs.drop(*[c for c in ("kept_text", "n_words", "n_removed") if c not in (id_col, text_col)])
    keyed = docs.withColumn("__row", row_key(id_col, text_col))
    found = repeated_windows(keyed.select(F.col("__row").alias("row"), F.col(text_col).cast("binary").alias("text")), min_words).toDF("__found", "__runs")

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, own in zip(texts, runs):
                words = (text or b"").split()
                covered = np.zeros(len(words) + 1, np.int64)
                for run in own if own is not None else ():
                    covered[run["start"]] += 1
                    covered[run["start"] + run["size"] - 1 + min_words] -= 1
                stay = np.cumsum(covered)[:-1] == 0
                kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay)]
                rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    joined = keyed.join(found, F.col("__row") == F.col("__found"), "left")
    return (joined.withColumn("__kept", keep(F.col(text_col).cast("binary"), "__runs"))
            .select(*docs.columns, "__kept.*"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words, of those in passages of 35 words that repeat, and a digest of the rest."""
    kept = remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
