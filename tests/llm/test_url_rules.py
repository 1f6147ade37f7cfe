"""Addresses and labels here are made up for the tests."""

import re
import time

from towerlens.llm.url_rules import LISTED, judge_urls, run_url_filter
from towerlens.sources import read_table


def by_hand(url):
    """Host, path and listed rule of an address."""
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in LISTED if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None


def test_listed_rules_on_all_pages(spark, data_root):
    data = f"{data_root}/sf0.01"
    urls = {r.page_id: r.url for r in read_table(spark, data, "pages").collect()}
    found = run_url_filter(spark, data).collect()
    verdicts = {h + p: v for h, p, v in LISTED}
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == by_hand(urls[r.page_id])
        assert r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_rules_need_the_same_evidence_at_every_size(spark):
    for good in (80, 20_000):
        urls = [(f"http://g{i}.fine.org/{i}", 1) for i in range(good)]
        urls += [(f"http://many.org/{i}", 0) for i in range(20)] + [(f"http://few.org/{i}", 0) for i in range(19)]
        pages = spark.createDataFrame([*((i, u) for i, (u, _) in enumerate(urls)), (-1, "http://many.org/new"), (-2, "http://few.org/new")],
                                      "page_id long, url string")
        labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(urls)], "doc_id long, quality int, toxic int")
        blocked = {r.url for r in judge_urls(pages, labels).where("verdict = 'block'").collect()}
        assert blocked == {"http://many.org/new", *(f"http://many.org/{i}" for i in range(20))}
    one = labels.where("doc_id = 20000")
    assert {r.verdict for r in judge_urls(pages, one).collect()} == {"allow"}


def test_rules_are_learned_from_combinations(spark):
    urls = []
    for i in range(60):
        urls += [(f"http://a{i}.shop.org/deals/{i}?ref=x", 0), (f"http://b{i}.shop.org/news/{i}", 1),
                 (f"http://c{i}.blog.org/deals/{i}", 1)]
    rows = list(enumerate(urls))
    odd = [None, "", "no address", "http://", "http://x.shop.org/deals/?q=1", "HTTP://X.Shop.ORG/news", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _) in rows] + [(1000 + i, u, None) for i, u in enumerate(odd)] + [(None, odd[4], None)],
                                  "page_id long, url string, rule string")
    labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in rows] + [(None, None, None)], "doc_id long, quality int, toxic int")
    found = {r.page_id: r for r in judge_urls(pages, labels).collect()}
    assert len(found) == len(rows) + len(odd) + 1
    for i, (_, quality) in rows:
        assert found[i].verdict == ("allow" if quality else "block")
    assert [found[1000 + i].verdict for i in range(len(odd))] == ["allow"] * 4 + ["block", "allow", "allow"]
    for i, url in enumerate(odd):
        assert (found[1000 + i].host, found[1000 + i].path, found[1000 + i].rule) == by_hand(url)
    assert {r.verdict for r in judge_urls(pages, labels.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), labels).count() == 0


def test_pages_that_share_many_tokens(spark):
    names = "&".join(f"name{i}=1" for i in range(25))
    for good in (0, 12):   # with good pages among them, no token is sure by itself
        urls = [(f"http://bad{i}.org/x?{names}", 0) for i in range(20)] + [(f"http://fine{i}.org/x?{names}", 1) for i in range(good)]
        pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)] + [(-1, "http://new.org/?name7=2"), (-2, "http://new.net/")], "page_id long, url string")
        labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(urls)], "doc_id long, quality int, toxic int")
        start = time.time()
        blocked = {r.page_id for r in judge_urls(pages, labels).where("verdict = 'block'").collect()}
        assert blocked == (set() if good else {-1, *range(20)}) and time.time() - start < 30
