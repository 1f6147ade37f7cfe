"""Blocks of text in an HTML page, and the elements that they lie in."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# A comment, a tag with its attributes, or a declaration; a tag that the page's end cuts off is no text.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
NAMING = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
                   " strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements that end when one of the named elements starts, unless the container comes first.
ENDS = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
        "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}
# What surrounds or interrupts an article, by element and by the words of its class, id or role.
FURNITURE = frozenset("head title script style nav aside footer form button select textarea iframe noscript template svg canvas"
                      " audio video object dialog menu noembed noframes".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice notices alert"
    " popup modal sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments respond reply"
    " replies share sharing social related recommended newsletter subscribe subscription complementary contentinfo search"
    " form dialog".split())
# "with-sidebar" says what an element holds, not what it is.
HOLDING = re.compile(r"\b(?:has|with|no|without)[-_]?[a-z]+")
MAIN = frozenset(("article", "main"))
# Elements nested deeper belong to their ancestor at this depth.
MAX_DEPTH = 64
# With so many elements open, the last one ends when another starts.
MAX_OPEN = 512


@dataclass
class Page:
    """Elements in page order, the page itself first, and the blocks of text in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[str] = field(default_factory=lambda: ["page"])
    # (element, text, characters of it inside links, whether it is furniture, whether it is in an article)
    blocks: list[tuple[int, str, int, bool, bool]] = field(default_factory=list)


@dataclass
class Open:
    """An element that has not ended yet."""

    tag: str
    element: int
    depth: int = 0
    link: bool = False
    furniture: bool = False
    main: bool = False


def _named(attributes: str) -> tuple[str, bool]:
    """The first word of an element's class, id or role, and whether any word marks furniture."""
    names = (HOLDING.sub("", (m[2] or m[3] or m[4] or "").lower()) for m in NAMING.finditer(attributes))
    words = [w for name in names for w in re.findall("[a-z]+", name)]
    return (words[0] if words else ""), not FURNITURE_WORDS.isdisjoint(words)


def read_page(html: str) -> Page:
    """Blocks of a page with character references decoded and white space made one space."""
    page, stack, pieces, linked = Page(), [Open("page", 0)], [], 0

    def end_block() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            block = stack[block_at()]
            page.blocks.append((block.element, text, linked, block.furniture, block.main))
        pieces, linked = [], 0

    def close(i: int) -> None:
        if any(o.tag not in INLINE for o in stack[i:]):
            end_block()
        del stack[i:]

    def block_at() -> int:
        """Place of the innermost open element that is no inline element."""
        i = len(stack) - 1
        while stack[i].tag in INLINE:
            i -= 1
        return i

    def add(text: str) -> None:
        nonlocal linked
        top = stack[-1]
        if top.furniture and top.tag in INLINE and not stack[block_at()].furniture:
            return   # furniture inside a line of text
        text = unescape(text)
        pieces.append(text)
        if top.link:
            linked += len(text)

    at = 0
    while m := TAG.search(html, at):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            # The end of an inline element never ends a block.
            i = len(stack) - 1
            while i and stack[i].tag != tag and not (tag in INLINE and stack[i].tag not in INLINE):
                i -= 1
            if i and stack[i].tag == tag:
                close(i)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            i = block_at()
            if tag in ENDS:
                ended, container = ENDS[tag][0].split(), ENDS[tag][1]
                i = len(stack) - 1
                while i and stack[i].tag not in container:
                    if stack[i].tag in ended:
                        close(i)
                        break
                    i -= 1
            elif stack[i].tag == "p":
                close(i)
            end_block()
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            close_tag = TAG.match(html, at)
            at = close_tag.end() if close_tag else len(html)
            continue
        if tag in VOID:
            continue
        if len(stack) == MAX_OPEN:
            close(MAX_OPEN - 1)
        above = stack[-1]
        name, marked = _named(m[3]) if m[3] else ("", False)
        marked = marked and tag not in ("html", "body")
        furniture = above.furniture or marked or tag in FURNITURE or (tag == "header" and not above.main)
        element = above.element
        if tag not in INLINE and above.depth < MAX_DEPTH:
            element = len(page.labels)
            page.parents.append(above.element)
            page.labels.append(f"{tag}.{name}" if name else tag)
        stack.append(Open(tag, element, above.depth + (tag not in INLINE), above.link or tag == "a", furniture,
                          above.main or tag in MAIN or name in MAIN))
    add(html[at:])
    close(0) if len(stack) > 1 else end_block()
    return page
