"""Conversations as training text, by templates compiled to Python closures.

The template language has text, ``{{ expression }}``, ``{% for x in y %}``,
``{% if a %}``, ``{% else %}``, ``{% end %}`` and ``{% generation %}`` around what
a model should learn to write. Expressions are names, attributes of messages,
string literals, ``+``, ``==`` and the filters ``| escape`` and ``| line``. There are no calls,
so a template can do nothing but render. It is parsed into a syntax tree,
constant parts are folded, and what remains becomes closures.

``escape`` makes control strings in a text harmless, ``line`` its line breaks
too. Both can be undone, so a rendered conversation can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = ("{% for m in messages %}<turn>{{ m.role | line }}\n"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% end %}{% else %}{{ m.text | escape }}{% end %}"
         "</turn>\n{% end %}")
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
ATOM = re.compile(r"\s*(?:'([^']*)'|([A-Za-z_]\w*)(?:\.([A-Za-z_]\w*))?|(==|\+|\|))")
# The characters that control strings and escapes begin with, and the line break, which ends a role.
ESCAPES = {"\\": "\\\\", "<": "\\[", "\n": "\\n"}
UNESCAPES = {v[1]: k for k, v in ESCAPES.items()}

Node = tuple
Render = Callable[[dict, list, list], None]


def escape(text: str) -> str:
    return re.sub(r"[\\<]", lambda m: ESCAPES[m[0]], text)


def one_line(text: str) -> str:
    return re.sub(r"[\\<\n]", lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: UNESCAPES[m[1]], text)


FILTERS = {"escape": escape, "line": one_line}


def _expression(source: str) -> Node:
    """Tree of an expression. Operators apply from left to right; ``==`` comes last."""
    tokens, at = [], 0
    source = source.rstrip()
    while at < len(source):
        m = ATOM.match(source, at)
        if not m:
            raise ValueError(f"cannot read {source[at:]!r} in a template")
        literal, name, attribute, operator = m.groups()
        tokens.append(operator or (("text", literal) if literal is not None else ("name", name, attribute)))
        at = m.end()

    def part(items: list) -> Node:
        if not items or isinstance(items[0], str) or len(items) % 2 == 0:
            raise ValueError(f"incomplete expression {source!r} in a template")
        tree = items[0]
        for operator, right in zip(items[1::2], items[2::2]):
            if operator == "|" and right[0] == "name" and right[1] in FILTERS and right[2] is None:
                tree = (right[1], tree)
            elif operator == "+" and not isinstance(right, str):
                tree = ("add", tree, right)
            else:
                raise ValueError(f"unknown operation in {source!r} in a template")
        return tree

    if "==" in tokens:
        at = tokens.index("==")
        return ("equal", part(tokens[:at]), part(tokens[at + 1:]))
    return part(tokens)


def parse(template: str) -> Node:
    """Syntax tree: ("block", node, ...) of text, output, for, if and generation nodes."""
    open_nodes: list[tuple[list, list]] = [(["block"], ["block"])]
    at = 0
    for m in [*TAG.finditer(template), None]:
        body = open_nodes[-1][1]
        if text := template[at:m.start() if m else None]:
            body.append(("text", text))
        if m is None:
            break
        at = m.end()
        words = (m[2] or "").split()
        if m[1] is not None:
            body.append(_expression(m[1]))
        elif words[:1] == ["for"] and len(words) == 4 and words[2] == "in":
            open_nodes.append((["for", words[1], words[3]], ["block"]))
        elif words[:1] == ["if"]:
            open_nodes.append((["if", _expression(m[2].strip()[2:])], ["block"]))
        elif words == ["generation"]:
            open_nodes.append((["generation"], ["block"]))
        elif words == ["else"] and open_nodes[-1][0][0] == "if" and len(open_nodes[-1][0]) == 2:
            head, done = open_nodes.pop()
            open_nodes.append(([*head, tuple(done)], ["block"]))
        elif words == ["end"] and len(open_nodes) > 1:
            head, done = open_nodes.pop()
            open_nodes[-1][1].append((*head, tuple(done)))
        else:
            raise ValueError(f"unknown tag {m[0]!r} in a template")
    if len(open_nodes) > 1:
        raise ValueError(f"{open_nodes[-1][0][0]!r} is not closed in a template")
    return tuple(open_nodes[0][1])


def fold(node: Node) -> Node:
    """The tree with constant expressions computed, constant branches chosen and neighbouring texts joined."""
    kind, *rest = node
    parts = [fold(p) if isinstance(p, tuple) else p for p in rest]
    constant = all(isinstance(p, tuple) and p[0] == "text" for p in parts)
    if kind in FILTERS and constant:
        return ("text", FILTERS[kind](parts[0][1]))
    if kind == "add" and constant:
        return ("text", parts[0][1] + parts[1][1])
    if kind == "equal" and constant:
        return ("text", "true" if parts[0][1] == parts[1][1] else "")
    if kind == "if" and parts[0][0] == "text":
        return parts[1] if parts[0][1] else parts[2] if len(parts) > 2 else ("block",)
    if kind == "block":
        flat: list[Node] = []
        for p in parts:
            for q in p[1:] if p[0] == "block" else [p]:
                if q[0] == "text" and flat and flat[-1][0] == "text":
                    flat[-1] = ("text", flat[-1][1] + q[1])
                else:
                    flat.append(q)
        return ("block", *flat)
    return (kind, *parts)


def _value(node: Node) -> Callable[[dict], object]:
    kind, *rest = node
    if kind == "text":
        return lambda env: rest[0]
    if kind == "name":
        name, attribute = rest
        return (lambda env: env[name]) if attribute is None else (lambda env: env[name][attribute])
    values = [_value(p) for p in rest]
    if kind in FILTERS:
        return lambda env: FILTERS[kind](values[0](env))
    if kind == "add":
        return lambda env: values[0](env) + values[1](env)
    return lambda env: values[0](env) == values[1](env)


def _closure(node: Node) -> Render:
    """Closure that appends a node's text to a list and the ends of learned parts to another."""
    kind, *rest = node
    if kind == "block":
        steps = [_closure(p) for p in rest]

        def block(env: dict, out: list, spans: list) -> None:
            for step in steps:
                step(env, out, spans)
        return block
    if kind == "for":
        name, items, body = rest[0], rest[1], _closure(rest[2])

        def loop(env: dict, out: list, spans: list) -> None:
            for item in env[items]:
                body({**env, name: item}, out, spans)
        return loop
    if kind == "if":
        test, *branches = _value(rest[0]), *map(_closure, rest[1:])

        def choose(env: dict, out: list, spans: list) -> None:
            branch = 0 if test(env) else 1
            if branch < len(branches):
                branches[branch](env, out, spans)
        return choose
    if kind == "generation":
        body = _closure(rest[0])

        def learned(env: dict, out: list, spans: list) -> None:
            start = len(out)
            body(env, out, spans)
            spans.append((start, len(out)))
        return learned
    value = _value(node)
    return lambda env, out, spans: out.append(value(env))


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Function from the template's variables to the text and the (start, end) of its learned parts."""
    body = _closure(fold(parse(template)))

    def render(**variables: object) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        spans: list[tuple[int, int]] = []
        body(variables, out, spans)
        at = [0]
        for piece in out:
            at.append(at[-1] + len(piece))
        return "".join(out), [(at[a], at[b]) for a, b in spans]
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a conversation that ``TURNS`` has rendered."""
    turns = re.findall(r"<turn>([^<\n]*)\n([^<]*)</turn>\n", formatted)
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): ``formatted`` text and ``learned`` spans.

    Turns are ordered by number (null first), then role and text. Null roles
    and texts are empty; rows without a conversation id form one conversation.
    Other columns are ignored. A conversation is one text, so its turns meet
    in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))

    @F.pandas_udf("formatted string, learned array<struct<start:int,end:int>>")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        for batch in batches:
            found = [run(messages=messages) for messages in batch]
            yield pd.DataFrame({"formatted": [f for f, _ in found],
                                "learned": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})

    # Otherwise Spark would gather and render a conversation again for every column that is used.
    once = render.asNondeterministic()
    return grouped.select("conv_id", once("messages").alias("r")).select("conv_id", "r.*")


def turns_read_back(formatted: Column) -> Column:
    """Array of (role, text) that :func:`read_turns` finds in a formatted conversation."""
    @F.pandas_udf("array<struct<role:string,text:string>>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"role": r, "text": t} for r, t in read_turns(f)] for f in batch])
    return of(formatted)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped."""
    @F.pandas_udf("string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series(["".join(unescape(t[s["start"]:s["end"]]) for s in own) for t, own in zip(texts, spans)], dtype=object)
    return of(formatted, learned)
