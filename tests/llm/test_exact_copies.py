import hashlib

from towerlens.llm import exact_copies
from towerlens.llm.exact_copies import drop_copies, mark_copies, run_exact_copies


def test_copies_match_grouping_by_text(spark, data_root):
    data = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in exact_copies.documents(spark, data).collect()}
    by_text = {}
    for i, t in texts.items():
        by_text.setdefault(t, []).append(i)
    found = run_exact_copies(spark, data).collect()
    assert len(found) == len(texts) and any(r.group_size > 1 for r in found)
    for r in found:
        ids = by_text[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_rows(odd_rows):
    found = mark_copies(odd_rows).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == [
        (0, 2, 4), (0, 4, 3), (1, 2, 4), (2, 2, 4), (2, 2, 4), (3, 4, 3), (4, 4, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1), (8, 8, 1)]
    assert sorted(r.doc_id for r in drop_copies(odd_rows).collect()) == [2, 4, 5, 6, 7, 8]
    assert mark_copies(odd_rows.limit(0)).count() == 0


def test_same_prefix_and_length_but_other_text(spark):
    head = "p" * exact_copies.PREFIX_CHARS
    docs = spark.createDataFrame([(i, head + t) for i, t in enumerate(["a", "b", "a"])], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in mark_copies(docs).collect()} == {(0, 2), (1, 1), (2, 2)}


def test_full_bitmap_changes_nothing(spark, corpus, monkeypatch):
    want = {tuple(r) for r in mark_copies(corpus).select("doc_id", "keep_id", "group_size").collect()}
    monkeypatch.setattr(exact_copies, "BITMAP_BITS", 1)
    assert {tuple(r) for r in mark_copies(corpus).select("doc_id", "keep_id", "group_size").collect()} == want
