"""Language-model scores of documents by masked pseudo-likelihood.

A small network sees the words on both sides of a masked word and gives the
probability of every word in its place. The sum of the log-probabilities of
all words of a document is its score. The network is trained on all documents:
in each round every task starts from the same weights, goes once over its
share of the documents, and the weights of all tasks are averaged in a shuffle,
weighted by words. Each document takes part in one round.

The most frequent words are classes of the network of their own; the others
share classes. The probability of such a word is that of its class times the
word's share of all words in the class. The shares come from the counts of all
words, a table that grows with the documents: tasks hold the counts of frequent
words, and list the others of each document for a join with the rest.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.corpus import documents
from towerlens.session import cut_lineage

SIDE = 2          # words seen on each side
GROUPS = 32       # the vocabulary has GROUPS groups of GROUPS words
WIDTH = 16
BUCKETS = 128     # classes for the words that are not among the frequent ones
CLASSES = GROUPS * GROUPS
KNOWN = 1 << 18   # words, at most, whose shares every task holds
EDGE = CLASSES    # stands for what lies beyond the ends of a text
ROUNDS = 3
STEP = 4096
RATE = 0.1
SHAPES = {"context": (2 * SIDE, CLASSES + 1, WIDTH), "group": (WIDTH + 1, GROUPS), "member": (GROUPS, WIDTH + 1, GROUPS)}
N_WEIGHTS = sum(int(np.prod(s)) for s in SHAPES.values())


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, count) of every word in the whole texts of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w for text in batch["text"] for w in (text.as_py() or b"").split())
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"])

    counts = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word binary, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _most_frequent(counts: DataFrame) -> dict[bytes, int]:
    """Counts of the words with classes of their own, in the order of the classes."""
    top = counts.orderBy(F.desc("count"), "word").limit(CLASSES - BUCKETS).collect()
    return {bytes(r["word"]): r["count"] for r in top}


class Vocabulary(NamedTuple):
    """What every task knows of words: place, class and log-share of the frequent ones, and the log-size of shared classes."""

    places: dict[bytes, int]
    classes: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray


def learn_words(counts: DataFrame) -> Vocabulary:
    """Vocabulary of up to ``KNOWN`` frequent words from the counts of all words."""
    top = _most_frequent(counts)
    sizes = np.zeros(BUCKETS)
    for r in counts.groupBy((F.crc32("word") % BUCKETS).alias("bucket")).agg(F.sum("count").alias("size")).collect():
        sizes[r["bucket"]] = r["size"]
    for word, count in top.items():
        sizes[zlib.crc32(word) % BUCKETS] -= count
    sizes = np.log(np.maximum(sizes, 1))
    level = F.floor(F.log2("count") * 4)
    words, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        words += r["words"]
        if words > KNOWN:
            break
        least = r["level"]
    known = counts.where(level >= least).toArrow().to_pydict() if least is not None else {"word": [], "count": []}
    others = {w: n for w, n in zip(known["word"], known["count"]) if w not in top}
    buckets = np.array([zlib.crc32(w) % BUCKETS for w in others], np.int64)
    return Vocabulary(
        {w: i for i, w in enumerate([*top, *others])},
        np.concatenate([np.arange(len(top)), CLASSES - BUCKETS + buckets]).astype(np.int16),
        np.concatenate([np.zeros(len(top)), np.log(np.array(list(others.values()), float)) - sizes[buckets]]), sizes)


def start_weights(seed: int = 7) -> np.ndarray:
    flat = np.random.default_rng(seed).normal(0, 0.1, N_WEIGHTS).astype(np.float32)
    flat[int(np.prod(SHAPES["context"])):] *= 0.1
    return flat


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights of each layer, as views of one flat array."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name], at = flat[at:at + n].reshape(shape), at + n
    return out


class Portion(NamedTuple):
    """Words of whole texts: their classes and log-shares, the words per text, and each text's words that no task knows."""

    classes: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray
    rare: list[list[bytes]]


def portions(texts: Iterable[bytes | None], vocabulary: Vocabulary) -> Iterator[Portion]:
    """Whole texts, split into words once, together until they have enough words to compute with.

    The share of a rare word is that of one that occurs once.
    """
    get = vocabulary.places.get
    places: list[int] = []
    sizes: list[int] = []
    rare: list[list[bytes]] = []

    def portion() -> Portion:
        at = np.array(places, np.int64)
        unknown = np.flatnonzero(at < 0)
        buckets = np.array([zlib.crc32(w) % BUCKETS for own in rare for w in own], np.int64)
        classes, shares = (np.append(known, 0)[at] for known in (vocabulary.classes, vocabulary.shares))
        classes[unknown], shares[unknown] = CLASSES - BUCKETS + buckets, -vocabulary.sizes[buckets]
        return Portion(classes.astype(np.int16), shares, np.array(sizes, np.int64), rare)

    for text in texts:
        words = (text or b"").split()
        own = [get(w, -1) for w in words]
        places += own
        sizes.append(len(own))
        rare.append([w for w, at in zip(words, own) if at < 0] if -1 in own else [])
        if len(places) >= 16 * STEP:
            yield portion()
            places, sizes, rare = [], [], []
    if sizes:
        yield portion()


def _soft(logits: np.ndarray) -> np.ndarray:
    """Softmax of each row. Logits stay small, as hidden values do; the limit only guards against overflow."""
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    logits /= (logits @ np.ones(logits.shape[1], logits.dtype))[:, None]
    return logits


def _sum_rows(into: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    into[index[first]] += np.add.reduceat(rows[order], first, axis=0)


def predict(weights: dict[str, np.ndarray], context: np.ndarray, target: np.ndarray,
            slope: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """Log-probability of each target class given the classes around it; adds the ascent direction to ``slope``.

    The probability of a class is that of its group times that within the group.
    """
    n = len(target)
    hidden = np.ones((n, WIDTH + 1), np.float32)
    np.tanh(sum(weights["context"][k][context[:, k]] for k in range(2 * SIDE)), out=hidden[:, :WIDTH])
    # small integers are sorted much faster
    group, member = (target // GROUPS).astype(np.uint8), target % GROUPS
    rows = np.arange(n)
    of_group = _soft(hidden @ weights["group"])
    logs = np.log(of_group[rows, group] + 1e-30)
    if slope is not None:
        error = -of_group
        error[rows, group] += 1
        slope["group"] += hidden.T @ error
        back = error @ weights["group"][:WIDTH].T
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(GROUPS + 1))
    for g in range(GROUPS):
        own = order[edges[g]:edges[g + 1]]
        if not len(own):
            continue
        here = hidden[own]
        within = _soft(here @ weights["member"][g])
        at = np.arange(len(own)), member[own]
        logs[own] += np.log(within[at] + 1e-30)
        if slope is not None:
            error = -within
            error[at] += 1
            slope["member"][g] += here.T @ error
            back[own] += error @ weights["member"][g][:WIDTH].T
    if slope is not None:
        back *= 1 - hidden[:, :WIDTH] ** 2
        for k in range(2 * SIDE):
            _sum_rows(slope["context"][k], context[:, k], back)
    return logs


def _masked(portion: Portion) -> tuple[np.ndarray, np.ndarray]:
    """Context classes and target class of every word of the texts."""
    n = len(portion.sizes)
    at = np.arange(len(portion.classes)) + SIDE * (np.repeat(np.arange(n), portion.sizes) + 1)
    line = np.full(len(at) + SIDE * (n + 1), EDGE, np.int16)
    line[at] = portion.classes
    return np.stack([line[at + d] for d in range(-SIDE, SIDE + 1) if d], 1), portion.classes


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, text_col: str = "text") -> np.ndarray:
    """Weights of the network after all documents have been seen once."""
    weights = start_weights()
    share = F.pmod(F.xxhash64(text_col), F.lit(rounds))
    for turn in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast((weights, vocabulary))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, words = sent.value
            flat, seen = start.copy(), 0
            square, slope = np.full(N_WEIGHTS, 1e-2, np.float32), np.zeros(N_WEIGHTS, np.float32)
            layers, slopes = views(flat), views(slope)
            for batch in batches:
                for portion in portions((t.as_py() for t in batch["text"]), words):
                    context, target = _masked(portion)
                    for at in range(0, len(target), STEP):
                        slope[:] = 0
                        part = target[at:at + STEP]
                        predict(layers, context[at:at + STEP], part, slopes)
                        slope /= len(part) ** 0.5
                        square += slope * slope
                        flat += RATE * slope / np.sqrt(square)
                    seen += len(target)
            if seen:
                yield pa.record_batch([pa.array(np.arange(N_WEIGHTS)), pa.array(flat.astype(float) * seen),
                                       pa.array(np.full(N_WEIGHTS, float(seen)))], ["place", "weight", "words"])

        part = docs.where(share == turn).select(F.col(text_col).cast("binary").alias("text"))
        found = (part.mapInArrow(learn, "place long, weight double, words double").groupBy("place")
                 .agg((F.sum("weight") / F.sum("words")).alias("weight")).toPandas())
        if len(found):
            weights = np.empty(N_WEIGHTS, np.float32)
            weights[found["place"]] = found["weight"]
        sent.unpersist()
    return weights


def log_probability(docs: DataFrame, text: Column, weights: np.ndarray, vocabulary: Vocabulary) -> Column:
    """Struct (n_words, log_prob, rare) of a text: its words, the sum of their log-probabilities, and the rare ones.

    Rare words, which the vocabulary does not hold, count as if they occurred once.
    """
    sent = docs.sparkSession.sparkContext.broadcast((weights, vocabulary))

    @F.pandas_udf("n_words long, log_prob double, rare array<binary>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        flat, words = sent.value
        layers = views(flat)
        for batch in texts:
            found = []
            for portion in portions(batch, words):
                context, target = _masked(portion)
                logs = [predict(layers, context[at:at + STEP], target[at:at + STEP]) for at in range(0, len(target), STEP)]
                own = np.repeat(np.arange(len(portion.sizes)), portion.sizes)
                sums = np.bincount(own, np.concatenate([np.empty(0), *logs]) + portion.shares, len(portion.sizes))
                found.append(pd.DataFrame({"n_words": portion.sizes, "log_prob": sums, "rare": portion.rare}))
            yield pd.concat(found) if found else pd.DataFrame({"n_words": [], "log_prob": [], "rare": []})
    return of(text.cast("binary"))


def score(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their texts, with ``log_prob_per_word``, ``log_prob`` and ``n_words``, by a network trained on them.

    Texts without words, null ones included, have log-probability 0 and none
    per word. Input columns with the names of results are replaced.
    """
    results = ("log_prob_per_word", "log_prob", "n_words")
    counts = cut_lineage(word_counts(docs, text_col))
    vocabulary = learn_words(counts)
    weights = train(docs, vocabulary, text_col=text_col)
    kept = [c for c in docs.columns if c not in (text_col, *results)]
    # Stored, so that each text is read once; the row numbers last as long as what is stored.
    scored = cut_lineage(docs.select(*kept, F.monotonically_increasing_id().alias("__row"),
                                     log_probability(docs, F.col(text_col), weights, vocabulary).alias("__s")))
    # A word that occurs once has the log-count 0.
    rare = (scored.select("__row", F.explode("__s.rare").alias("word")).join(counts.where("count > 1"), "word")
            .groupBy("__row").agg(F.sum(F.ln("count")).alias("__rare")))
    log_prob = F.col("__s.log_prob") + F.coalesce("__rare", F.lit(0.0))
    return scored.join(rare, "__row", "left").select(
        *kept, F.try_divide(log_prob, F.col("__s.n_words")).alias(results[0]), log_prob.alias(results[1]), F.col("__s.n_words").alias(results[2]))


def run_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the mean and the summed log-probability of its words."""
    return score(documents(spark, data_dir).select("doc_id", "text"))
