"""Wrapper induction: align the DOM trees of a site's pages and collect text statistics per slot.

Trees are aligned by simple tree matching: Yang, "Identifying Syntactic Differences Between Two
Programs" (1991). Wrappers merge the same way as individual pages, so they can be built in stages.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import NamedTuple

import xxhash

from newsvane.llm.dom import PROSE_LABEL, Block, Element

# Text is boilerplate if it fills a slot on at least this fraction of the pages with that slot.
CONSTANT_SHARE = 0.8
# Two articles can share a paragraph or headline, so these need more pages to count as boilerplate.
_MIN_PAGES_FOR_PROSE = 5
_MENU_LINK_SHARE = 0.7
# Fraction of the variable text needed to qualify as the main region, with and without a headline.
_HEADLINED_SHARE, _DOMINANT_SHARE = 0.3, 0.6
# Keywords in a class, id or role attribute that indicate article content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LENGTH_BITS = 20


def _fingerprint(block: Block) -> int:
    """Hash a block's text and pack its non-link length into the low bits."""
    length = min(len(block.text) - block.link_chars, (1 << _LENGTH_BITS) - 1)
    return xxhash.xxh32_intdigest(block.text.encode()) << _LENGTH_BITS | length


@dataclass(eq=False)
class Slot:
    """A wrapper node with its page count, character counts and text fingerprint frequencies."""

    label: str
    n_pages: int
    n_chars: int
    link_chars: int
    texts: Counter[int]
    children: list[Slot]

    @classmethod
    def of_page(cls, element: Element) -> Slot:
        """Build a wrapper from a single page."""
        blocks = element.blocks
        children = [cls.of_page(child) for child in element.children]
        sizes = sum(len(b.text) for b in blocks), sum(b.link_chars for b in blocks)
        return cls(
            element.label, 1, *sizes, Counter(set(map(_fingerprint, blocks))), children
        )

    @classmethod
    def from_json(cls, tree_json: str) -> Slot:
        """Deserialize a tree produced by ``to_json``."""

        def decode(fields: list) -> Slot:
            return cls(
                *fields[:4], Counter(dict(fields[4])), list(map(decode, fields[5]))
            )

        return decode(json.loads(tree_json))

    def to_json(self) -> str:
        """Serialize the tree as nested JSON arrays."""

        def encode(slot: Slot) -> list:
            nested_fields = sorted(slot.texts.items()), list(map(encode, slot.children))
            return [
                slot.label,
                slot.n_pages,
                slot.n_chars,
                slot.link_chars,
                *nested_fields,
            ]

        return json.dumps(encode(self), separators=(",", ":"))

    def bare(self) -> Slot:
        """Return a copy of the tree with the same labels and all statistics reset."""
        return Slot(
            self.label, 0, 0, 0, Counter(), [child.bare() for child in self.children]
        )

    def paths(self) -> dict[Slot, int]:
        """Map this slot and each descendant to a hash of its label path, in breadth-first order."""
        paths, queue = {}, [(self, 0)]
        for slot, parent_hash in queue:
            paths[slot] = xxhash.xxh64_intdigest(slot.label.encode(), parent_hash) >> 1
            queue += [(child, paths[slot]) for child in slot.children]
        return paths

    def constants(self) -> set[int]:
        """Return the fingerprints of this slot's boilerplate texts."""
        cutoff = (
            _MIN_PAGES_FOR_PROSE
            if self.label.partition(" ")[0] in (PROSE_LABEL, "h1")
            else 2
        )
        cutoff = max(cutoff, CONSTANT_SHARE * self.n_pages)
        return {fp for fp, n_pages in self.texts.items() if n_pages >= cutoff}

    def varying_chars(self) -> float:
        """Return this slot's mean text length per page, excluding boilerplate and links."""
        constant_chars = sum(
            self.texts[fp] * (fp % (1 << _LENGTH_BITS)) for fp in self.constants()
        )
        return max(self.n_chars - self.link_chars - constant_chars, 0) / self.n_pages


class _Matching(NamedTuple):
    """A partial sibling matching: last matched index, pair count, latest pairs and predecessor."""

    place: int
    size: int
    pairs: list[tuple]
    before: _Matching | None


def match_trees(left: Element | Slot, right: Slot) -> list[tuple]:
    """Return a maximum matching of same-label nodes that preserves parents and sibling order."""
    if left.label != right.label:
        return []
    labels = [child.label for child in left.children]
    if labels == [child.label for child in right.children] and len(set(labels)) == len(
        labels
    ):
        child_matches = map(match_trees, left.children, right.children)
        return [(left, right), *(pair for pairs in child_matches for pair in pairs)]

    indices_by_label = {label: [] for label in labels}
    for index, right_child in enumerate(right.children):
        if right_child.label in indices_by_label:
            indices_by_label[right_child.label].append(index)
    # Entries are strictly increasing in both end index and size. Only nodes with equal labels are
    # compared, so siblings from a site's other layouts add little overhead.
    best = [_Matching(-1, 0, [], None)]
    for child in left.children:
        for index in reversed(indices_by_label[child.label]):
            pairs = match_trees(child, right.children[index])
            pos = bisect_left(best, index, key=attrgetter("place"))
            size = best[pos - 1].size + len(pairs)
            if pos == len(best) or best[pos].place > index or best[pos].size < size:
                dominated = slice(pos, bisect_right(best, size, key=attrgetter("size")))
                best[dominated] = [_Matching(index, size, pairs, best[pos - 1])]
    matching, current = [(left, right)], best[-1]
    while current:
        matching += current.pairs
        current = current.before
    return matching


def _merge_slot(slot: Slot, other: Slot, matches: dict[Slot, Slot]) -> None:
    """Recursively merge ``other`` into ``slot`` in place.

    Siblings whose relative order no page determines are ordered by label, so that independently
    built wrappers still align.
    """
    slot.n_pages += other.n_pages
    slot.n_chars += other.n_chars
    slot.link_chars += other.link_chars
    slot.texts.update(other.texts)
    children, added, start = [], [], 0
    for child in other.children:
        if child in matches:
            index = slot.children.index(matches[child], start)
            children += heapq.merge(
                slot.children[start:index], added, key=attrgetter("label")
            )
            children.append(matches[child])
            _merge_slot(matches[child], child, matches)
            added, start = [], index + 1
        else:
            added.append(child)
    slot.children = [
        *children,
        *heapq.merge(slot.children[start:], added, key=attrgetter("label")),
    ]


def merge_wrappers(serialized_wrappers: list[str]) -> str:
    """Align a site's JSON-serialized wrappers and sum their statistics."""
    merged = Slot("", 0, 0, 0, Counter(), [])
    for other in map(Slot.from_json, sorted(serialized_wrappers)):
        _merge_slot(merged, other, dict(match_trees(other, merged)))
    return merged.to_json()


def remove_paths(tree_json: str, excluded_paths: set[int]) -> str:
    """Prune the slots whose path hashes are in ``excluded_paths`` from a serialized tree."""
    tree = Slot.from_json(tree_json)
    paths = tree.paths()
    for slot in paths:
        slot.children = [
            child for child in slot.children if paths[child] not in excluded_paths
        ]
    return tree.to_json()


def map_nodes_to_slots(
    tree: Slot, template: Slot, slot_ids: dict[Slot, int]
) -> list[int | None]:
    """Return the matching slot ID for each node of a page's tree, or None if it is unmatched."""
    matches = dict(match_trees(tree, template))
    return [slot_ids.get(matches.get(node)) for node in tree.paths()]


def _find_main_region(page: Element, slots: dict[Element, Slot]) -> Element:
    """Find the main content element based on the distribution of the site's variable text."""
    elements, weights, parents = list(page.walk()), {}, {}
    for element in reversed(elements):
        weights[element] = slots[element].varying_chars() + sum(
            map(weights.get, element.children)
        )
        parents.update(dict.fromkeys(element.children, element))

    def max_by_weight(tag: str, candidates: list[Element]) -> Element | None:
        return max(
            (e for e in candidates if e.tag == tag), key=weights.get, default=None
        )

    if (main := max_by_weight("main", elements)) and weights[main]:
        page, elements = main, list(main.walk())
    article = max_by_weight("article", elements)
    cutoff = _HEADLINED_SHARE * weights[page]
    if article and (
        weights[article] >= cutoff or max_by_weight("h1", list(article.walk()))
    ):
        return article
    region = headline = max_by_weight("h1", elements)
    if headline and weights[headline]:
        while region is not page and weights[region] - weights[headline] < cutoff:
            region = parents[region]
        return region
    hits = (
        e
        for e in elements
        if _CONTENT_WORDS & set(e.label.split()) and weights[e] >= cutoff
    )
    region = max(hits, key=weights.get, default=page)
    while (child := max(region.children, key=weights.get, default=None)) and (
        weights[child] > _DOMINANT_SHARE * weights[region]
        and not any(
            other.label == PROSE_LABEL and weights[other] for other in region.children
        )
    ):
        region = child
    return region


def apply_wrapper(page: Element, wrapper: Slot | None) -> str:
    """Extract the non-boilerplate text of a page's main region, one block per line."""
    slots = dict(match_trees(page, wrapper)) if wrapper else {}
    for element in page.walk():
        if element not in slots:
            slots[element] = Slot.of_page(replace(element, children=[]))
    region, blocks = _find_main_region(page, slots), []
    for element in region.walk():
        slot = slots[element]
        may_be_menu = (
            region.tag != "article"
            and element.label != PROSE_LABEL
            and element.tag != "h1"
        )
        if not (may_be_menu and slot.link_chars > _MENU_LINK_SHARE * slot.n_chars):
            constants = slot.constants()
            blocks += [
                b
                for b in element.blocks
                if not (constants and _fingerprint(b) in constants)
            ]
    return "\n".join(block.text for block in sorted(blocks))
