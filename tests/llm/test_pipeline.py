"""The stages in a row, on documents made up for the test."""

import zlib

import numpy as np

from corpus_pipeline import STAGES, run

GOOD = " ".join(f"word{i}" for i in range(300))
EXTRA = {"row": "1", "starts": "'s'", "fail_short": "true", "n_words": "-5", "kept": "2.5", "keep_id": "3", "component_id": "4",
         "fingerprint": "'f'", "host": "'h'", "id": "9", "piece": "8", "length": "cast(null AS int)"}


def made_up_documents(spark):
    """Good texts, an exact and a near copy, a short one and one with a secret."""
    texts = [f"{k} {GOOD} {k}" .replace("word", f"w{k}x") for k in range(6)]
    texts += [texts[0], texts[1] + " more", "too short", texts[2].replace("w2x7 ", "token = abcdefgh12345678 "), None]
    rows = [(i, t, "en", f"host{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *[f"{value} AS {name}" for name, value in EXTRA.items()])


def test_stages_keep_other_columns(spark, tmp_path):
    docs = made_up_documents(spark)
    extra = docs.select(*EXTRA).distinct().collect()
    kept = docs
    for name, stage in STAGES[:-1]:
        found = stage(spark, kept, str(tmp_path))
        assert found.dtypes == docs.dtypes, name
        assert found.select(*EXTRA).distinct().collect() == extra
        found.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
    ids = {r.doc_id for r in kept.collect()}
    assert {2, 3, 4, 5} <= ids | {9} and 8 not in ids and 10 not in ids and len(ids & {0, 6}) == 1
    assert not any("abcdefgh12345678" in r.text for r in kept.collect())


def test_run_packs_every_document_that_is_left(spark, tmp_path):
    made_up_documents(spark).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    packed = run(spark, str(tmp_path)).collect()
    assert {0, 6} & {r.doc_id for r in packed} and not {8, 10} & {r.doc_id for r in packed}
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in own) <= 1024 for own in by_sequence.values())
    assert all(zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) == r.ids_crc32 for r in packed)
