"""A forgiving reader of HTML into flat node lists, and features of its nodes."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

# Attributes up to the end of a tag.  Quotes count only where a value begins, and a
# tag that is never closed ends before the next one, so no part is read twice.
_ATTRIBUTES = r"""(?:[^<>"'=]++|=\s*+(?:"[^"]*"|'[^']*')|[="'])*+"""
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b" + _ATTRIBUTES + r">?.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*+)(" + _ATTRIBUTES + r")>?|<[!?][^<>]*+>?", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                    re.IGNORECASE)
_PART = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small "
                   "span strong sub sup time u var wbr".split())
# An opening tag of these ends an open one of the same kind that was never closed.
SELF_ENDING = frozenset("li dt dd tr td th option".split())
# Elements that a page doesn't show.
HIDDEN = frozenset("noscript template svg iframe".split())
# A run of text that lies directly in the page body, with the inline elements in it.
RUN = "#text"
# Inline elements looked through for an open one that a new element ends.
LOOK_BACK = 64
PAGE_PARTS = frozenset("nav header footer aside form button select menu dialog head".split())
TEXT_PARTS = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# Words in class, id and role that page furniture and articles usually carry.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer form gdpr header legal login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related reply "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())


@dataclass
class Page:
    """Elements in page order with their parents, and text runs with the element they lie in.

    ``places`` says where in the source each element begins.
    """

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    places: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)

    def add(self, tag: str, names: str, parent: int, place: int) -> int:
        """Append an element; returns its number."""
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.places.append(place)
        return len(self.tags) - 1


class _Open:
    """The elements that are open while a page is read: their tags and numbers."""

    def __init__(self):
        self.tags, self.nodes, self.count, self.hidden = ["html"], [0], {}, 0

    def push(self, tag: str, node: int) -> None:
        self.tags.append(tag)
        self.nodes.append(node)
        self.count[tag] = self.count.get(tag, 0) + 1
        self.hidden += tag in HIDDEN

    def cut(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        for tag in self.tags[depth:]:
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN
        del self.tags[depth:], self.nodes[depth:]

    def close(self, tag: str) -> None:
        """Close the innermost ``tag``, if one is open."""
        if self.count.get(tag):
            depth = len(self.tags) - 1
            while self.tags[depth] != tag:
                depth -= 1
            self.cut(depth)

    def make_room(self, tag: str) -> None:
        """End what can't hold a new ``tag``: an open paragraph, list item, cell or run of text."""
        block = tag not in INLINE and (tag not in VOID or tag == "hr")
        if block and len(self.tags) > 1 and self.tags[1] == RUN:
            self.cut(1)
        ends = {tag} & SELF_ENDING | ({"p"} if block else set())
        if not any(self.count.get(e) for e in ends):
            return
        for depth in range(len(self.tags) - 1, max(0, len(self.tags) - 1 - LOOK_BACK), -1):
            if self.tags[depth] in ends:
                self.cut(depth)
                break
            if self.tags[depth] not in INLINE:
                break


def read_page(source: str) -> Page:
    """Parse a whole page in one pass; tags that are never opened or closed do no harm."""
    page, open_, at = Page(), _Open(), 0

    def say(start: int, end: int) -> None:
        text = html.unescape(source[start:end])
        if open_.hidden or not text:
            return
        if len(open_.tags) == 1 and not text.isspace():
            open_.push(RUN, page.add(RUN, "", 0, start))
        page.texts.append((open_.nodes[-1], text))

    for token in _TOKEN.finditer(source):
        say(at, token.start())
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE and not open_.hidden:
            page.texts.append((open_.nodes[-1], " "))
        if token[2]:
            open_.close(tag)
            continue
        if tag in ("html", "body"):
            continue
        open_.make_room(tag)
        if tag in VOID:
            continue
        if open_.hidden:
            open_.push(tag, open_.nodes[-1])
            continue
        if tag in INLINE and len(open_.tags) == 1:
            open_.push(RUN, page.add(RUN, "", 0, token.start()))
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])).lower() if token[4] else ""
        open_.push(tag, page.add(tag, names, open_.nodes[-1], token.start()))
    say(at, len(source))
    return page


FEATURES = ("depth", "furniture tags on path", "article tags on path", "furniture names on path",
            "article names on path", "furniture tag", "text tag", "furniture name", "article name",
            "own text", "subtree text", "link share", "tag density", "sentence marks",
            "share of page text", "children", "siblings", "place among siblings",
            "siblings of same tag", "text against siblings")


def node_features(page: Page) -> np.ndarray:
    """One row of ``FEATURES`` per element."""
    n = len(page.tags)
    parent = page.parents
    own, links, marks = [0] * n, [0] * n, [0] * n
    for node, text in page.texts:
        own[node] += len(text.strip())
        marks[node] += text.count(". ") + text.count(", ")
    total, nodes, children = own[:], [1] * n, [0] * n
    same: dict[tuple[int, str], int] = {}
    for i in range(n - 1, 0, -1):
        up = parent[i]
        if page.tags[i] == "a":
            links[i] = total[i]
        total[up] += total[i]
        links[up] += links[i]
        marks[up] += marks[i]
        nodes[up] += nodes[i]
        children[up] += 1
        same[up, page.tags[i]] = same.get((up, page.tags[i]), 0) + 1
    path = [(0, 0, 0, 0, 0)] * n
    place, seen = [0] * n, [0] * n
    out = np.zeros((n, len(FEATURES)), dtype=np.float32)
    for i in range(n):
        tag, up = page.tags[i], max(parent[i], 0)
        words = set(_PART.findall(page.names[i])) if page.names[i] else set()
        here = (1, tag in PAGE_PARTS, tag in ("article", "main"),
                len(FURNITURE_NAMES & words) / len(words) if words else 0,
                bool(words) and not ARTICLE_NAMES.isdisjoint(words))
        above = path[up] if i else (0, 0, 0, 0, 0)
        path[i] = tuple(a + b for a, b in zip(above, here))
        place[i] = seen[up]
        seen[up] += 1
        brothers = children[up] or 1
        out[i] = (*path[i], here[1], tag in TEXT_PARTS, here[3], here[4], own[i], total[i],
                  links[i] / (total[i] + 1), nodes[i] / (total[i] + 1), marks[i],
                  total[i] / (total[0] + 1), children[i], brothers, place[i] / brothers,
                  same.get((up, tag), 1) / brothers, total[i] * brothers / (total[up] + 1))
    return out
