"""Main text of web pages, by wrappers learned for every host.

Pages of a host are made from one template. Their element trees are aligned by
simple tree matching, the order-preserving match of most elements, and merged
into the host's wrapper. What always reads the same is template; slots whose
text varies hold content. A block is extracted if it is no template text and
doesn't belong to a menu, an advert or other furniture, which varies as well.

Wrappers merge in any order, so each task learns from its own pages and the
parts are merged by host. All pages take part.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.llm.page_blocks import Page, read_page
from towerlens.llm.url_rules import url_parts
from towerlens.session import cut_lineage
from towerlens.sources import read_table

# A slot is template if it reads the same on so many pages with different articles.
MIN_PAGES = 8
# Siblings are aligned one by one up to this number; longer rows of them are joined by name first.
MAX_SIBLINGS = 32
# Elements that a wrapper holds; slots beyond are taken for content.
MAX_SLOTS = 2000
# Partial wrappers of a host are merged in so many groups before they meet.
HOST_PARTS = 32
# Wrappers up to this size in all are sent to every task; beyond it, pages are joined to them by host.
BROADCAST_BYTES = 32 << 20

# tag: name of the element; text: digest of its own text, "" for none, null if it varies; pages: digests of pages that
# have it, MIN_PAGES at most; slots: the elements inside.
Slot = dict


def _digest(texts: Iterable[str]) -> str:
    joined = "\n".join(texts)
    return blake2b(joined.encode(errors="replace"), digest_size=8).hexdigest() if joined else ""


def is_content(page: Page) -> list[bool]:
    """Per block, whether it may belong to the main text by what the page itself says.

    Where a page marks an article, nothing else counts. Elsewhere, blocks that
    consist mostly of links are menus.
    """
    marked = any(main and not furniture for _, _, _, furniture, main in page.blocks)
    return [not furniture and (main if marked else 2 * linked <= len(text)) for _, text, linked, furniture, main in page.blocks]


def slots_of(page: Page) -> tuple[Slot, dict[int, list[int]]]:
    """A page as a wrapper of its own, and the page's elements behind each slot, by the slot's identity.

    Neighbours of one name are repetitions and share a slot.
    """
    below: list[list[int]] = [[] for _ in page.labels]
    for element, parent in enumerate(page.parents[1:], 1):
        below[parent].append(element)
    texts: dict[int, list[str]] = {}
    for element, text, *_ in page.blocks:
        texts.setdefault(element, []).append(text)
    seen = [_digest(text for (_, text, *_), content in zip(page.blocks, is_content(page)) if content)]
    behind: dict[int, list[int]] = {}

    def slot(members: list[int]) -> Slot:
        runs: list[list[int]] = []
        for element in (e for m in members for e in below[m]):
            if runs and page.labels[runs[-1][0]] == page.labels[element]:
                runs[-1].append(element)
            else:
                runs.append([element])
        if len(members) > 1 or len(runs) > MAX_SIBLINGS:
            by_name: dict[str, list[int]] = {}
            for run in runs:
                by_name.setdefault(page.labels[run[0]], []).extend(run)
            runs = list(by_name.values())
        made = {"tag": page.labels[members[0]], "text": _digest(t for m in members for t in texts.get(m, ())), "pages": seen,
                "slots": [slot(run) for run in runs]}
        behind[id(made)] = members
        return made

    return slot([0]), behind


def matching(a: list[Slot], b: list[Slot]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two rows of siblings: the number of matched elements, and the matched places."""
    if [s["tag"] for s in a] == [s["tag"] for s in b]:
        return sum(1 + matching(x["slots"], y["slots"])[0] for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    weight = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    pair = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            if x["tag"] == y["tag"]:
                pair[i, j] = 1 + matching(x["slots"], y["slots"])[0]
            weight[i + 1][j + 1] = max(weight[i][j + 1], weight[i + 1][j], weight[i][j] + pair.get((i, j), 0))
    found, i, j = [], len(a), len(b)
    while i and j:
        if weight[i][j] == weight[i - 1][j]:
            i -= 1
        elif weight[i][j] == weight[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return weight[-1][-1], found[::-1]


def merge(wrapper: Slot, other: Slot) -> None:
    """Align ``other`` with ``wrapper`` and add what it shows."""
    if wrapper["text"] != other["text"]:
        wrapper["text"] = None
    if len(wrapper["pages"]) < MIN_PAGES:
        wrapper["pages"] = sorted({*wrapper["pages"], *other["pages"]})[:MIN_PAGES]
    slots, i, j = [], 0, 0
    for x, y in matching(wrapper["slots"], other["slots"])[1]:
        merge(wrapper["slots"][x], other["slots"][y])
        slots += [*wrapper["slots"][i:x], *other["slots"][j:y], wrapper["slots"][x]]
        i, j = x + 1, y + 1
    wrapper["slots"] = [*slots, *wrapper["slots"][i:], *other["slots"][j:]]


def trim(wrapper: Slot, left: int = MAX_SLOTS) -> int:
    """Keep the first ``left`` elements of a wrapper; returns how many more it could hold."""
    left -= 1
    for n, slot in enumerate(wrapper["slots"]):
        if left <= 0:
            del wrapper["slots"][n:]
            break
        left = trim(slot, left)
    return left


def has_template(wrapper: Slot) -> bool:
    return (bool(wrapper["text"]) and len(wrapper["pages"]) >= MIN_PAGES) or any(map(has_template, wrapper["slots"]))


def template_elements(wrapper: Slot, page: Slot, behind: dict[int, list[int]]) -> set[int]:
    """Elements of a page whose text is the wrapper's own."""
    found: set[int] = set()
    if page["text"] and wrapper["text"] == page["text"] and len(wrapper["pages"]) >= MIN_PAGES:
        found.update(behind[id(page)])
    for i, j in matching(wrapper["slots"], page["slots"])[1]:
        found |= template_elements(wrapper["slots"][i], page["slots"][j], behind)
    return found


def main_text(html: str, wrapper: Slot | None = None) -> str:
    """The main text of a page, with the wrapper of its host if there is one."""
    page = read_page(html)
    template = template_elements(wrapper, *slots_of(page)) if wrapper else set()
    return " ".join(text for (element, text, *_), content in zip(page.blocks, is_content(page))
                    if content and element not in template)


def _merged(wrappers: Iterable[str]) -> str:
    first, *others = map(json.loads, wrappers)
    for other in others:
        merge(first, other)
        trim(first)
    return json.dumps(first)


def learn_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, wrapper) of every host that has template text. Pages without a host teach nothing."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Slot] = {}
        part = 0
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                page, _ = slots_of(read_page(html))
                if host in found:
                    merge(found[host], page)
                    trim(found[host])
                else:
                    trim(page)
                    found[host] = page
            if len(found) > MAX_SLOTS:
                yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})
                found = {}
        yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]}, dtype=object)

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [_merged(sorted(rows["wrapper"]))]})

    schema = "host string, wrapper string"
    read = pages.select(url_parts(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html"))
    parts = read.where("host != '' and html is not null").mapInPandas(learn, schema)
    halves = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(HOST_PARTS))).groupBy("host", "part").applyInPandas(join, schema)
    telling = F.udf(lambda wrapper: has_template(json.loads(wrapper)), "boolean")
    return halves.groupBy("host").applyInPandas(join, schema).where(telling("wrapper"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, replacing a column of that name.

    Blocks come in page order, joined by one space. A null or empty page has
    an empty text. Pages without a host are judged by what they say themselves.
    """
    wrappers = cut_lineage(learn_wrappers(pages, url_col, html_col).toDF("__host", "__wrapper"))
    size = wrappers.agg(F.sum(F.octet_length("__wrapper"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str | None, Slot | None] = {None: None}
        for pages, own in batches:
            if len(known) > MAX_SLOTS:
                known = {None: None}
            for w in own.unique():
                if w not in known:
                    known[w] = json.loads(w)
            yield pd.Series([main_text(html or "", known[w]) for html, w in zip(pages, own)], dtype=object)

    host = url_parts(F.col(url_col))[0]
    joined = pages.withColumn("__at", host).join(wrappers, F.col("__at") == F.col("__host"), "left")
    return joined.withColumn(text_col, text(F.col(html_col), F.col("__wrapper"))).select(*dict.fromkeys([*pages.columns, text_col]))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and the text's length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
