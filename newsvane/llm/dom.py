"""Parse a web page into a tree of block elements and their text, tolerating malformed HTML.

Elements identified as boilerplate by their tag, role or class are removed here, because comparing
pages cannot distinguish a rotating ad or a reader's comment from the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Text in more deeply nested elements is assigned to the ancestor at this depth.
MAX_DEPTH = 100
# Label shared by all prose elements, so that they map to a single template slot.
PROSE_LABEL = "p"

# HTML tags grouped by their role in a page.
_PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu noscript template".split()
)
_LAYOUT_TAGS = frozenset("div section table tr td".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address article caption center dd details dl dt fieldset figcaption figure h1 hgroup hr li "
    "main ol summary tbody tfoot th thead ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS | _OTHER_BLOCK_TAGS
_WIDGET_TAGS = frozenset("button select svg iframe object canvas audio video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FRAME_TAGS = frozenset("html head body".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Longer runs of unnamed layout elements are treated as a list rather than as page columns.
_MAX_LAYOUT_RUN = 8

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          |[!?/][^>]*+>?
          |\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*|([a-z]+)")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A run of text between two block tags; ``place`` is its index in document order."""

    place: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Element:
    """A block element or, after merging, a run of siblings with the same label."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in pre-order."""
        stack = [self]
        while stack:
            element = stack.pop()
            stack += reversed(element.children)
            yield element

    def n_chars(self) -> int:
        """Return the total text length of this element and its descendants."""
        return sum(
            len(block.text) for element in self.walk() for block in element.blocks
        )


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, bool]:
    """Return an element's label, which omits numbers, and whether it is marked as boilerplate."""
    base_label = PROSE_LABEL if tag in _PROSE_TAGS else tag
    if not raw_attributes:
        return base_label, tag in _BOILERPLATE_TAGS
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    tokens = set(_NAME.findall(identifiers)) - {""}
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(tokens)
        or "hidden" in attributes
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
    return " ".join([base_label, *sorted(tokens)]), is_boilerplate


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("", "")
        self._open = [self.root]
        self._texts: list[str] = []
        self._n_blocks = self._link_chars = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            text = (
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += self._in_link and len(text.strip())

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            block = Block(self._n_blocks, text, min(self._link_chars, len(text)))
            self._open[-1].blocks.append(block)
            self._n_blocks += 1
        self._texts, self._link_chars, self._muted_by = [], 0, []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._open.pop()
            if tag not in _VOID_TAGS and len(self._open) <= MAX_DEPTH:
                element = Element(tag, *_classify_element(tag, attributes))
                self._open[-1].children.append(element)
                self._open.append(element)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self.add_text(" ")
        elif tag in _VOID_TAGS or tag in _FRAME_TAGS or attributes.endswith("/"):
            return
        elif (
            tag in _WIDGET_TAGS
            or tag in self._muted_by[:1]
            or _classify_element(tag, attributes)[1]
        ):
            self._muted_by += [tag] if self._muted_by[:1] in ([], [tag]) else []

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted_by[:1]:
            self._muted_by.pop()


def _remove_boilerplate(
    element: Element, page_chars: int, in_article: bool = False
) -> None:
    """Remove boilerplate, unless it contains an article's headline or wraps the main content."""

    def should_keep(child: Element) -> bool:
        tags = {node.tag for node in child.walk()}
        wraps_content = bool(tags & {"h1", "main"}) and 2 * child.n_chars() > page_chars
        return wraps_content or ("h1" in tags and (in_article or "article" in tags))

    element.children = [
        c for c in element.children if not c.is_furniture or should_keep(c)
    ]
    for child in element.children:
        if child.children:
            _remove_boilerplate(child, page_chars, in_article or child.tag == "article")


def _merge_siblings(siblings: list[Element]) -> Element:
    """Merge a run of same-label siblings, so the tree structure is independent of page length."""
    first = siblings[0]
    children = [child for element in siblings for child in element.children]
    if len(siblings) > 1:
        first.blocks = [block for element in siblings for block in element.blocks]
        children.sort(key=lambda child: child.label)
    first.children = []
    for label, group in groupby(children, lambda child: child.label):
        members = list(group)
        are_columns = (
            len(siblings) == 1
            and label in _LAYOUT_TAGS
            and len(members) <= _MAX_LAYOUT_RUN
        )
        first.children += (
            [_merge_siblings([child]) for child in members]
            if are_columns
            else [_merge_siblings(members)]
        )
    return first


def parse_page(html: str) -> Element:
    """Parse a page into a merged tree without scripts, styles, comments or marked boilerplate."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("﻿"))
    builder.add_text(parts[0])
    for i in range(1, len(parts), _MARKUP.groups + 1):
        _, slash, tag, attributes, text = parts[i : i + _MARKUP.groups + 1]
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _remove_boilerplate(builder.root, builder.root.n_chars())
    return _merge_siblings([builder.root])
