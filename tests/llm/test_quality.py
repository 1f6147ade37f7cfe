import re
from collections import Counter

from pyspark.sql import functions as F

from towerlens.llm.quality import RULES, host_verdicts, judge, keep_good, run_quality_rules


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_plain_python(spark, corpus, data_root):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    found = run_quality_rules(spark, f"{data_root}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        want = counts_by_hand(texts[r.doc_id])
        assert tuple(r[n] for n in NAMES) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)


def test_odd_rows(odd_rows):
    found = judge(odd_rows).collect()
    assert sorted(tuple(r[n] for n in NAMES) for r in found) == sorted(counts_by_hand(r.text) for r in odd_rows.collect())
    assert not any(r.kept for r in found)
    assert judge(odd_rows.limit(0)).count() == 0


def test_bad_host_is_rejected_but_not_on_little_evidence(spark):
    hosts = [("good%d" % i, 200, 6 + i) for i in range(12)] + [("bad", 200, 190), ("tiny", 1, 1)]
    rows = spark.createDataFrame([(h, i < bad) for h, n, bad in hosts for i in range(n)] + [(None, True)], "host string, bad boolean")
    judged = rows.withColumns({f"__fail_{r}": F.col("bad") & F.lit(r == "short") for r in RULES})
    verdicts = {r["__host"]: r["__host_rejected"] for r in host_verdicts(judged, "host").collect()}
    assert [h for h, rejected in verdicts.items() if rejected] == ["bad"] and len(verdicts) == 14


def rates_by_hand(hosts):
    """Failure rate of each host, shrunk by the beta prior that mean and variance of all rates give."""
    rates = [bad / n for n, bad in hosts.values()]
    mean = sum(rates) / len(rates)
    var = sum((r - mean) ** 2 for r in rates) / len(rates)
    weight = min(1000.0, max(10.0, mean * (1 - mean) / var - 1))
    return {h: (bad + mean * weight) / (n + weight) for h, (n, bad) in hosts.items()}


def test_documents_of_a_rejected_host_go(spark, monkeypatch):
    hosts = {"a": (40, 2), "b": (40, 4), "c": (40, 39), "d": (3, 3), "e": (40, 22)}
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(100 * k + i, h, "short text" if i < bad else f"{good} {h} {i}", "mine", 7, True, 1.5)
            for k, (h, (n, bad)) in enumerate(hosts.items()) for i in range(n)] + [(999, None, good, "mine", 7, True, 1.5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, row string, n_words int, fail_short boolean, kept double")
    rejected = {h for h, rate in rates_by_hand(hosts).items() if rate > 0.5}
    assert "c" in rejected and "a" not in rejected
    want = {r[0] for r in rows if r[2] != "short text" and r[1] not in rejected}
    for bound in (200_000, -1):
        monkeypatch.setattr("towerlens.llm.quality.BROADCAST_HOSTS", bound)
        assert {r.doc_id for r in judge(docs).where("kept").collect()} == want
        kept = keep_good(docs)
        assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == want
        assert kept.exceptAll(docs).count() == 0
