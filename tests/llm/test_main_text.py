import random
import time

from pyspark.sql import functions as F

from towerlens.llm import main_text as module
from towerlens.llm.main_text import extract_main_text, main_text, matching, slots_of
from towerlens.llm.page_blocks import read_page


def made_up_page(i, article, extra=""):
    """A page made up for the tests: a menu and an advert that vary, and a line that all pages share."""
    return (f"<html><body class='with-sidebar'><div><ul><li><a href=/{i}>Go {i}</a><li><a href=/>Home</a></ul></div>"
            f"<div class=ad>Buy {i}</div><div><div>Read by thousands every day</div>{article}</div>{extra}</body></html>")


def test_blocks_of_untidy_markup():
    text = ("<title>T</title><style>p{}</style><script>var t='</p><p>no</p>';</script><!-- <p>no --><nav><a>no</a></nav>"
            "<article><header><h1>A &amp; B&#33;</h1></header><p>one<br>two <b>three\n\t four<p>fi<i>ve</i> a < b &amp c</p>"
            "six<ul><li>x<li>y <span class='ad'>no <b>no</b></span>z</ul><form>no</form><div id=comments><p>no</div>"
            "<table><tr><td>1<td>2<tr><td>3</table></article><footer>no</footer><p cut='")
    assert main_text(text) == "A & B! one two three four five a < b & c six x y z 1 2 3"


def test_text_without_marks_of_an_article():
    page = made_up_page(1, "<h2>Title</h2><p>Text with <a>a link</a> inside</p>", "<aside>no</aside>")
    assert main_text(page) == "Read by thousands every day Title Text with a link inside"


def test_wrapper_drops_what_all_pages_share(spark):
    pages = [(i, "http://A.example.com/x", made_up_page(i, f"<h2>Title {i}</h2><p>Text {i}</p>" + "<p>More</p>" * (i % 3))) for i in range(12)]
    # The same article again and again, or few pages, teach nothing.
    pages += [(100 + i, "http://copies.example.com", made_up_page(i, "<p>Same</p>")) for i in range(12)]
    pages += [(200 + i, "http://few.example.com", made_up_page(i, f"<p>Text {i}</p>")) for i in range(module.MIN_PAGES - 1)]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)).collect()}
    for i, *_ in pages[:12]:
        assert found[i] == " ".join([f"Title {i} Text {i}", *["More"] * (i % 3)])
    assert {found[100 + i] for i in range(12)} == {"Read by thousands every day Same"}
    assert found[203] == "Read by thousands every day Text 3"


def test_join_by_host_gives_the_same(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "http://a.b/", made_up_page(i, f"<p>Text {i}</p>")) for i in range(10)], "page_id long, url string, html string")
    monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    assert {r.text for r in extract_main_text(pages).collect()} == {f"Text {i}" for i in range(10)}


def test_matching_finds_the_most_elements():
    def best(a, b):
        if not a or not b:
            return 0
        both = 1 + best(a[0]["slots"], b[0]["slots"]) + best(a[1:], b[1:]) if a[0]["tag"] == b[0]["tag"] else 0
        return max(both, best(a[1:], b), best(a, b[1:]))

    draw = random.Random(5)
    tree = lambda depth: [{"tag": draw.choice("ab"), "slots": tree(depth - 1)} for _ in range(draw.randint(0, 3))] if depth else []
    for _ in range(200):
        a, b = tree(2), tree(2)
        size, pairs = matching(a, b)
        assert all(a[i]["tag"] == b[j]["tag"] for i, j in pairs) and pairs == sorted(pairs)
        if [s["tag"] for s in a] != [s["tag"] for s in b]:
            assert size >= best(a, b) - 1
        assert size == sum(1 + matching(a[i]["slots"], b[j]["slots"])[0] for i, j in pairs)


def test_long_and_deep_pages_take_no_time():
    start = time.time()
    deep = "<div>" * 20000 + "<p>deep</p>" + "</b></div>" * 20000
    long = "<article>" + "<p>a&lt;b</p><ul><li>c</ul>" * 20000 + "</article>"
    assert main_text(deep) == "deep" and main_text(long) == " ".join(["a<b c"] * 20000)
    slots, _ = slots_of(read_page(long))
    module.merge(slots, slots_of(read_page(long))[0])
    assert main_text("<a b='" * 50000 + "<!--" * 50000) == ""
    assert time.time() - start < 20


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "http://h/", "", "x"), (3, None, "<p>a</p>", "x"), (3, None, "<p>a</p>", "x"), (None, "h", "a\x00b &#0; &bogus;", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string").withColumns(
        {"text": F.lit(7), "host": F.lit("mine")})
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    assert sorted((r.page_id or 0, r.text, r.host) for r in found.collect()) == [
        (0, "a\x00b � &bogus;", "mine"), (1, "", "mine"), (2, "", "mine"), (3, "a", "mine"), (3, "a", "mine")]
    assert extract_main_text(pages.limit(0)).count() == 0
