import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from towerlens.llm import pseudo_likelihood
from towerlens.llm.pseudo_likelihood import (BUCKETS, CLASSES, EDGE, GROUPS, N_WEIGHTS, SIDE, Portion, _masked, learn_words,
                                             log_probability, predict, score, start_weights, train, views, word_counts)


def portion_of(*texts):
    """Texts given as classes."""
    return Portion(np.concatenate(texts).astype(np.int16), np.zeros(sum(map(len, texts))), np.array(list(map(len, texts))), [])


def plain_score(weights, classes):
    """Summed log-probability of a text's classes, word by word."""
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    padded, total = [EDGE] * SIDE + classes + [EDGE] * SIDE, 0.0
    for at, c in enumerate(classes, SIDE):
        around = [padded[at + d] for d in range(-SIDE, SIDE + 1) if d]
        hidden = np.append(np.tanh(sum(weights["context"][k][a].astype(float) for k, a in enumerate(around))), 1)
        total += math.log(softmax(hidden @ weights["group"])[c // GROUPS])
        total += math.log(softmax(hidden @ weights["member"][c // GROUPS])[c % GROUPS])
    return total


def test_context_of_neighbouring_texts_is_apart():
    context, target = _masked(portion_of([1, 2], [], [3]))
    assert target.tolist() == [1, 2, 3]
    assert context.tolist() == [[EDGE, EDGE, 2, EDGE], [EDGE, 1, EDGE, EDGE], [EDGE] * 4]


def test_slope_is_the_gradient_and_probabilities_sum_to_one():
    flat = start_weights().astype(np.float64)
    context, target = _masked(portion_of([5, 900, 33, 5, 1], [1023]))
    slope = np.zeros(N_WEIGHTS)
    predict(views(flat), context, target, views(slope))
    for i in [*np.flatnonzero(slope)[::2500], *np.argsort(-abs(slope))[:5]]:
        up, down = flat.copy(), flat.copy()
        up[i] += 1e-3
        down[i] -= 1e-3
        change = (predict(views(up), context, target).sum(dtype=float) - predict(views(down), context, target).sum(dtype=float)) / 2e-3
        assert abs(change - slope[i]) < 2e-3 + 0.02 * abs(slope[i])
    every = predict(views(flat), np.repeat(context[:1], CLASSES, 0), np.arange(CLASSES))
    assert abs(np.exp(every).sum() - 1) < 1e-3


def test_held_out_sentences_score_above_shuffled_ones(spark):
    draw = random.Random(4)

    def text():
        out = ["w0"]
        for _ in range(draw.randrange(30, 60)):
            out.append("w%d" % ((int(out[-1][1:]) * 3 + draw.randrange(3)) % 40))
        return out
    docs = spark.createDataFrame([(" ".join(text()),) for _ in range(4000)], "text string").repartition(3)
    vocabulary = learn_words(word_counts(docs))
    weights = train(docs, vocabulary)
    pairs = []
    for _ in range(200):
        words = text()
        pairs.append((" ".join(words), " ".join(draw.sample(words, len(words)))))
    held = spark.createDataFrame(pairs, "real string, mixed string")
    found = held.select(*[log_probability(held, F.col(c), weights, vocabulary)["log_prob"].alias(c) for c in held.columns]).collect()
    assert sum(r.real > r.mixed for r in found) >= 190


@pytest.mark.parametrize("known", [0, 1000, 1 << 18])
def test_every_word_has_its_own_probability(spark, monkeypatch, known):
    monkeypatch.setattr(pseudo_likelihood, "KNOWN", known)
    draw = random.Random(5)
    texts = [" ".join("w%d" % (3000 * draw.random() ** 2) for _ in range(50)) for _ in range(400)]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[0]), (900, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).cache()
    counts = Counter(w.encode() for _, t in rows for w in t.split())
    top = [w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:CLASSES - BUCKETS]]
    classes = {w: top.index(w) if w in top else CLASSES - BUCKETS + zlib.crc32(w) % BUCKETS for w in counts}
    sizes = Counter()
    for w, n in counts.items():
        sizes[classes[w]] += n
    weights = views(train(docs, learn_words(word_counts(docs))))
    want = {}
    for _, t in rows:
        words = [w.encode() for w in t.split()]
        want[t] = plain_score(weights, [classes[w] for w in words]) + sum(math.log(counts[w] / sizes[classes[w]]) for w in words)
    found = score(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    texts = dict(rows)
    assert all(abs(r.log_prob - want[texts[r.doc_id]]) < 0.01 and r.n_words == 50 for r in found)


def test_odd_rows(odd_rows):
    found = {r.doc_id: r for r in score(odd_rows.withColumn("log_prob", F.lit("x"))).collect()}
    assert found[3].log_prob == 0 and found[3].log_prob_per_word is None and found[8].n_words == 6000 and found[8].log_prob < 0
    assert score(odd_rows.limit(0)).count() == 0
