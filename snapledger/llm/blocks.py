"""HTML pages as a sequence of leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!(?:[^>]*)>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
WHOLE_PAGE = {"html", "body"}  # their names say what a page has, not what a block is
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
MATH = set("maction math menclose merror mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
           "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE |= MATH
ANNOTATIONS = {"annotation", "annotation-xml"}  # a formula once more, in another notation
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("head iframe noscript object script select style svg template textarea title".split())
RAW = set("iframe noscript script style textarea title".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table"}


class Block(NamedTuple):
    """A block's text, the tags around it from the outside in, their name parts, and its characters in links."""
    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int


class Element(NamedTuple):
    tag: str
    names: frozenset[str]
    skipped: bool


def attributes_of(markup: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(markup):
        found.setdefault(name.lower(), "".join(values))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true"
            or bool(NOT_SHOWN.search(attributes.get("style", ""))))


def leaf_blocks(html: str | None) -> list[Block]:
    """The visible blocks of a page in order, character references decoded and white space collapsed.

    Tags needn't match: an end tag closes what is open inside its element, and
    one without a start is passed over. Text after an unclosed comment or
    script is left out, as a browser does.
    """
    html = html or ""
    blocks: list[Block] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked = at = 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not (stack and stack[-1].skipped):
            parts.append(raw)
            if any(e.tag == "a" for e in stack[-4:]):
                linked += len(raw)

    def finish() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(parts)).split())
        if words:
            around = tuple(e.tag for e in stack if e.tag not in INLINE)
            blocks.append(Block(words, around, frozenset().union(*(e.names for e in stack)), linked))
        parts.clear()
        linked = 0

    while match := TOKEN.search(html, at):
        text(html[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag in ANNOTATIONS and any(e.tag == "math" for e in stack):
            if not match[1] and not match[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>|(?=</math\s*>)", re.I).search(html, at)
                at = end.end() if end else at
            continue
        if tag not in INLINE:
            finish()
        if match[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag not in INLINE:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag == "p" or stack[k].tag in CLOSES.get(tag, ()):
                    del stack[k:]
                    break
                if stack[k].tag in SCOPES or stack[k].tag not in INLINE and tag not in CLOSES:
                    break
        if tag in VOID:
            continue
        markup = match[3] or ""
        attributes = attributes_of(markup) if markup else {}
        names = frozenset(p.lower() for name in ("class", "id", "role") if tag not in WHOLE_PAGE
                          for p in NAME_PART.findall(attributes.get(name, "")))
        skipped = tag in SKIPPED or bool(stack and stack[-1].skipped) or is_hidden(attributes)
        if not markup.endswith("/") or tag != "svg" and tag not in MATH:
            stack.append(Element(tag, names, skipped))
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            stack.pop()
    if "<" not in html[at:] or not html[at:].lstrip().startswith("<"):
        text(html[at:])
    finish()
    return blocks
