"""Extract the main text of web pages with a learned model of their elements.

Boosted trees judge every element by its place, text density, links, siblings
and the words in its attributes.  Decoding goes over the whole tree at once:
below an element that is dropped everything is dropped, and of all choices that
respect this the most likely one is taken.

No labelled pages are needed: the model learns from ``TRAINING_PAGES`` laid-out
pages made here, whose article and furniture are known.  Pages are independent,
so extraction is one pass without a shuffle.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.boosting import BoostedTrees
from wayfarer.llm.dom import FURNITURE_NAMES, Page, node_features, read_page

TRAINING_PAGES = 900
_PLAIN_NAMES = ("price", "holder", "free", "item", "line", "first", "large", "intro", "box", "wide")


def _words(rng: random.Random, low: int, high: int) -> str:
    """Filler text: only its length, commas and full stops matter to the model."""
    out = ["word"[:rng.randint(1, 4)] * rng.randint(1, 2) + rng.choice(["", "", "", "", "", ",", "."])
           for _ in range(rng.randint(low, high))]
    return " ".join(out) + rng.choice([".", ".", ""])


def _furniture(rng: random.Random) -> str:
    """One piece of page furniture: menu, header, notice, advert, form, comments and the like."""
    links = "".join(f"<li><a href=x>{_words(rng, 1, 3)}</a></li>" for _ in range(rng.randint(2, 12)))
    kind = rng.choice(["menu", "header", "footer", "aside", "notice", "form", "comments", "related"])
    plain = rng.random() < 0.5
    if kind == "menu":
        return f"<nav><ul>{links}</ul></nav>" if plain else \
            f'<div class="{rng.choice(["menu", "nav-bar", "breadcrumb"])}"><ul>{links}</ul></div>'
    if kind == "form":
        return f"<form><label>{_words(rng, 1, 6)}</label><button>{_words(rng, 1, 2)}</button></form>"
    if kind == "comments":
        said = "".join(f"<div class=comment><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}</p></div>"
                       for _ in range(rng.randint(1, 8)))
        return f'<{"section" if plain else "div"} id="comments">{said}</{"section" if plain else "div"}>'
    if kind == "related":
        return f'<div class="{rng.choice(["related-posts", "share", "social", "pagination"])}"><ul>{links}</ul></div>'
    body = rng.choice([_words(rng, 2, 40), f"<p>{_words(rng, 3, 40)}</p>", f"<ul>{links}</ul>"])
    if kind == "notice":
        name = rng.choice(["ad", "ads banner", "cookie-notice", "promo", "newsletter", "sponsored", "popup"])
        return f'<div class="{name}">{body}</div>'
    return f"<{kind}>{body}</{kind}>" if plain else \
        f'<div class="{ {"aside": "sidebar"}.get(kind, kind) }">{body}</div>'


def _article_name(rng: random.Random) -> str:
    """Often nothing, else a class that shares a word with page furniture, such as ``share-price``."""
    return "" if rng.random() < 0.8 else f' class="{rng.choice(sorted(FURNITURE_NAMES))}-{rng.choice(_PLAIN_NAMES)}"'


def training_page(rng: random.Random) -> str:
    """A page whose article lies between ``<!--in-->`` and ``<!--out-->``."""
    bare = rng.random() < 0.25  # an article without an element around it
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if not bare or rng.random() < 0.7 else []
    for _ in range(rng.choice([1, 2, 4, 8, 20])):
        text, name = _words(rng, 1, rng.choice([3, 20, 120])), _article_name(rng)
        plain = _words(rng, 12, 120)
        parts.append(rng.choice([
            f"<p{name}>{text}</p>", f"<p{name}>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>",
            f"<h2>{_words(rng, 1, 6)}</h2>", f"<blockquote>{text}</blockquote>",
            f"<p>{text} <a href=x>{_words(rng, 1, 3)}</a> {text}</p>",
            "<ul>" + f"<li>{text}</li>" * rng.randint(1, 5) + "</ul>"]
            if not bare or rng.random() < 0.4 else
            [f"{plain}<br><br>", f"{plain} <a href=x>{_words(rng, 1, 3)}</a> {plain}<br>", f"{plain}<hr>"]))
    if rng.random() < 0.3:
        parts.insert(rng.randint(min(1, len(parts)), len(parts)), f"<!--out-->{_furniture(rng)}<!--in-->")
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", " class=content"),
                            ("div", ' class="post-body"'), ("div", " id=article"), ("section", " class=story")])
    # menus and small print may lie directly in the body too
    loose = lambda: rng.choice([" | ".join(f"<a href=x>{_words(rng, 1, 2)}</a>" for _ in range(rng.randint(2, 8))),
                                f"&copy; {_words(rng, 1, 4)}"]) if rng.random() < 0.15 else ""
    before = "".join(_furniture(rng) for _ in range(rng.randint(0, 4))) + loose() + "<hr>"
    after = "<hr>" + loose() + "".join(_furniture(rng) for _ in range(rng.randint(0, 4)))
    inside = "".join(parts)
    return (f"<head><title>{_words(rng, 2, 9)}</title></head>{before}<!--in-->"
            f"{inside if bare else f'<{tag}{name}>{inside}</{tag}>'}<!--out-->{after}")


def _labelled(source: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a training page's elements and whether each belongs to the article."""
    page = read_page(source)
    marks = [(m.start(), m[0] == "<!--in-->") for m in re.finditer("<!--(?:in|out)-->", source)]
    last = np.searchsorted([place for place, _ in marks], page.places)
    inside = np.array([False] + [kept for _, kept in marks])[last]
    inside[0] = True
    return node_features(page), inside.astype(float)


@lru_cache(maxsize=1)
def element_model() -> BoostedTrees:
    """The trees, learned from made-up layouts; the same on every call."""
    rng = random.Random(5)
    x, y = zip(*(_labelled(training_page(rng)) for _ in range(TRAINING_PAGES)))
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y))


def choose(page: Page, margins: np.ndarray) -> list[bool]:
    """The most likely set of kept elements in which no kept element lies in a dropped one."""
    keep = -np.logaddexp(0, -margins)
    drop = -np.logaddexp(0, margins)
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parents[i]] += max(keep[i], drop[i])
        drop[page.parents[i]] += drop[i]
    kept = [True] * len(keep)
    for i in range(1, len(keep)):
        kept[i] = kept[page.parents[i]] and keep[i] > drop[i]
    return kept


def main_texts(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page, white space as single spaces."""
    out = []
    for a in range(0, len(sources), 64):
        pages = [read_page(s or "") for s in sources[a:a + 64]]
        tables = [node_features(p) for p in pages]
        margins = np.split(model.margins(np.concatenate(tables)), np.cumsum([len(t) for t in tables])[:-1])
        for page, margin in zip(pages, margins):
            kept = choose(page, margin)
            out.append(" ".join("".join(t for node, t in page.texts if kept[node]).split()))
    return out


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``, the article of each page; null, empty and article-less pages give ''."""
    shared = pages.sparkSession.sparkContext.broadcast(element_model())

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(main_texts(column.to_pylist(), shared.value), pa.string())

    return pages.withColumn(into, extract(F.col(html)))
