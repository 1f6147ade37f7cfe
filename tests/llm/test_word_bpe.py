import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from towerlens.llm.word_bpe import WordBpe, decoded_text, run_word_tokens, token_ids


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_tokenizer(file, corpus):
    library, own = Tokenizer.from_file(file), WordBpe(file)
    draw = random.Random(1)
    odd = ["", " ", "A<|endoftext|>b <|StartOfText|> <|startoftext|>", "ΟΔΟΣ Σ İstanbul", "e\u0301 \u0301 a\u0323\u0307", "don't I'LL ,'s",
           "x\x1cy\x85z\u2003q\u00a0r\t\r\n\x0b", "12 34½ ² 三", "\U0001F600\U0001F468\u200d\U0001F469", "a\x00b", "Ǆ ß ﬁ",
           "".join(draw.choice("abcdeth") for _ in range(3000)), "ha" * 500, "!" * 999]
    for text in [*odd, *(r.text or "" for r in corpus.collect())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text[:50]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns(spark, data_root, file, odd_rows):
    assert run_word_tokens(spark, f"{data_root}/sf0.001").where("n_tokens > 0").count() > 0
    ids = odd_rows.select("doc_id", token_ids(F.col("text"), file).alias("ids"))
    found = {r.doc_id: (len(r.ids), r.t) for r in ids.select("*", decoded_text(F.col("ids"), file).alias("t")).collect()}
    assert found[3] == found[4] == found[5] == (0, "") and found[6] == (1, "one</w>")
    assert ids.limit(0).count() == 0
