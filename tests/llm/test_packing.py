import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from towerlens.llm.packing import best_fit, byte_encoder, byte_ranks, pack, pack_documents, run_sequence_packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_encoder_equals_tokenizer(tokenizer):
    encode = byte_encoder(byte_ranks())
    for text in ("", " ", "  a  b \n c\n\n d ", "don't <|endoftext|>  x", "x\x1c y \x85 z  q", "naïve 12 3,4\t 'll ", "a" * 3000):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def check(rows, texts, tokenizer):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids, at = ids_of(tokenizer, texts[doc]), 0
        for i, p in enumerate(sorted(pieces, key=lambda p: p.piece)):
            assert (p.piece, p.start) == (i, at) and (i == 0 or p.length == 1024)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    total = sum(r.length for r in rows)
    return len(by_sequence), -(-total // 1024)


def test_all_documents_are_packed(spark, corpus, data_root, tokenizer):
    texts = {r.doc_id: r.text for r in corpus.collect()}
    used, least = check(run_sequence_packing(spark, f"{data_root}/sf0.001").collect(), texts, tokenizer)
    assert used <= 1.05 * least + 1


def test_every_capacity_binds():
    lengths = np.random.default_rng(1).integers(1, 600, 500)
    bins, offsets = best_fit(lengths, 1000, 4, 500_000)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 1000 and len(own) <= 4 and (own ** 2).sum() <= 500_000
        assert sorted(offsets[bins == b]) == [0, *np.cumsum(own[np.argsort(offsets[bins == b])])[:-1]]


def test_order_of_pieces_does_not_matter(spark):
    pieces = [(i, 1 + i * i % 700) for i in range(200)]
    packed = [{tuple(r) for r in pack(spark.createDataFrame(rows, "doc_id long, length long")).collect()}
              for rows in (pieces, pieces[::-1])]
    assert packed[0] == packed[1]


def test_slices_of_one_task(spark, monkeypatch):
    monkeypatch.setattr("towerlens.llm.packing.MAX_TASKS", 1)
    pieces = spark.createDataFrame([(i, 1 + i * i % 700) for i in range(1000)], "doc_id long, length long")
    rows = pack(pieces, per_slice=300).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(rows) == 1000 and sum(r.length for r in rows) / 1024 > 0.95 * len(sequences) - 3
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1024


def test_odd_rows(odd_rows):
    rows = pack_documents(odd_rows, byte_ranks()).collect()
    assert sum(r.length == 1 for r in rows) == 3
    assert pack_documents(odd_rows.limit(0), byte_ranks()).count() == 0
