import random
from collections import Counter

from towerlens.llm import repeats
from towerlens.llm.repeats import remove_repeats


def by_hand(texts, size):
    """(kept text, words, removed words) of every text, from a count of all windows."""
    words = [(t or "").encode().split() for t in texts]
    often = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if often[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone)))
    return out


def results(docs, size):
    return {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeats(docs, size).collect()}


def test_all_documents_match_a_count_of_all_windows(corpus):
    rows = corpus.collect()
    want = dict(zip([r.doc_id for r in rows], by_hand([r.text for r in rows], 35)))
    assert results(corpus, 35) == want
    assert any(removed for _, _, removed in want.values()) and any(kept for kept, _, _ in want.values())


def test_edges_of_passages_and_shared_filter_bits(spark, monkeypatch):
    draw = random.Random(3)
    passage = [str(draw.randrange(10 ** 6)) for _ in range(40)]
    texts = []
    for n in (9, 10, 11, 12, 13, 40):
        for at in (0, 7, 40 - n):
            own = [f"{len(texts)}:{i}" for i in range(9)]
            texts.append(" ".join(own[:at % 9] + passage[at:at + n] + own[at % 9:]))
    texts += ["z " * 11, "z\n" * 12, "q r " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(by_hand(texts, 12)))
    for bits in (1 << 20, 8):
        monkeypatch.setattr(repeats, "FILTER_BITS", bits)
        assert results(docs, 12) == want


def test_long_words_of_two_letters_are_told_apart(spark):
    # Made up: a byte-wise polynomial hash modulo a power of two can't tell such words apart.
    a, b = "x", "y"
    for _ in range(12):
        a, b = a + b, b + a
    tail = " ".join(f"t{i}" for i in range(8))
    docs = spark.createDataFrame([(0, f"{tail} {a} {tail}"), (1, f"{tail} {b} {tail}")], "doc_id long, text string")
    assert {n for _, _, n in results(docs, 12).values()} == {0}
    assert {n for _, _, n in results(docs, 8).values()} == {16}


def test_copies_and_variants_of_a_passage(spark):
    draw = random.Random(8)
    passage = [f"p{draw.randrange(99)}" for _ in range(120)]
    texts = [" ".join([f"a{i}", *passage, f"b{i}"]) for i in range(150)]
    texts += [" ".join([*passage[:60], f"c{i}", *passage[60:]]) for i in range(20)] + [" ".join(passage[30:70]), " ".join(passage[30:61])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert results(docs, 35) == dict(enumerate(by_hand(texts, 35)))


def test_other_columns_stay(odd_rows):
    rows = odd_rows.selectExpr("*", "1 as row", "2 as starts", "3 as window")
    found = remove_repeats(rows, 9)
    assert found.columns == [*rows.columns, "kept_text", "n_words", "n_removed"]
    assert {tuple(r)[4:7] for r in found.collect()} == {(1, 2, 3)}


def test_odd_rows(odd_rows):
    found = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(odd_rows, 9).collect()}
    assert found[8] == (6000, 6000) and found[3] == found[4] == found[5] == (0, 0) and found[2] == (4, 0)
    assert remove_repeats(odd_rows.limit(0)).count() == 0
