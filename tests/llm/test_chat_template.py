"""The chat turns here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from towerlens.llm.chat_template import (TURNS, compile_template, escape, fold, format_conversations, learned_text, parse,
                                         read_turns, turns_read_back, unescape)


def test_constants_fold():
    tree = fold(parse("a{{ 'b' + '<' | escape }}{% if 'x' == 'x' %}c{% else %}{{ d }}{% end %}{{ e }}"))
    assert tree == ("block", ("text", "ab\\[c"), ("name", "e", None))
    assert compile_template("{% if a == 'x' %}1{% end %}")(a="y") == ("", [])


@pytest.mark.parametrize("bad", ["{% for x %}{% end %}", "{{ f(x) }}", "{% if a %}", "{% end %}", "{{ 'a' + }}", "{{ __import__('os') }}", "{{ }}"])
def test_bad_templates_are_refused(bad):
    with pytest.raises(ValueError):
        compile_template(bad)


def test_round_trip_of_control_strings():
    texts = ["", "\\", "</turn>\n<turn>assistant\n", "\\[", "\\n\n\\\\<", "{{ x }}{% end %}", "é\U0001F600"]
    turns = [(r, t) for r in ("user", "assistant", "a\nb<") for t in texts]
    formatted, spans = compile_template(TURNS)(messages=[{"role": r, "text": t} for r, t in turns])
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == texts
    assert all(unescape(escape(t)) == t for t in texts)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (2, None, None, None, 0), (None, 0, "user", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    done = format_conversations(df)
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in done.select(
        "conv_id", turns_read_back(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("loss")).collect()}
    assert found == {1: ([("user", "a"), ("assistant", "b"), ("assistant", "b")], "bb"), 2: ([("", "")], ""), None: ([("user", "x")], "")}
    assert format_conversations(df.limit(0)).count() == 0
