"""Main text of web pages by two passes over their blocks.

The first pass judges each block alone by its length, its share of linked text and its
density of stop words.  Short blocks, such as headings and brief paragraphs, stay open; in
the second pass they take the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from interactome.llm.annotate import annotate
from interactome.llm.quality_rules import STOP_WORDS

#: Blocks of fewer characters are decided by their neighbours.
SHORT = 70
#: Blocks with more of their characters in links are lists of links.
LINKED = 0.4
#: Outside an article element, longer text with a smaller share of stop words isn't prose.
PROSE = 0.08

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""", re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|side-?bar|complementary"
    r"|menu|nav|navbar|navigation|breadcrumbs?|toolbar|header|masthead|footer|contentinfo|comments?|disqus|replies|share|sharing|social"
    r"|related|recommended|newsletter|subscribe|signup|login|search)(?:$|[\s_-])",
    re.I,
)
_RAW = {t: re.compile(f"</{t}(?=[\\s/>])", re.I) for t in ("script", "style", "textarea", "noscript", "template", "iframe", "svg", "title", "select")}
_DROPPED = frozenset("nav footer aside form button dialog menu head".split())
_ARTICLE = frozenset(("article", "main"))
_NESTED = _DROPPED | _ARTICLE | frozenset("header section div ul ol table figure details body".split())
_BREAKS = _NESTED | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr td th caption pre blockquote address hr figcaption summary legend html".split())
_STOPS = frozenset(STOP_WORDS)


class Block(NamedTuple):
    text: str
    linked: int
    article: int  # which article element it stands in; 0 for none
    heading: bool


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without those of menus, notices and other side matter."""
    found: list[Block] = []
    parts: list[str] = []
    nested: list[tuple[str, bool, int]] = [("", False, 0)]  # element, dropped, article
    articles = linked = at = 0
    in_link = heading = False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, nested[-1][2], heading))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not nested[-1][1]:
            parts.append(text)
            linked += len(text) if in_link else 0

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            add(" ")
        elif name in _RAW and not tag[1]:
            end = _RAW[name].search(html, at)
            at = end.start() if end else len(html)
        if name not in _BREAKS:
            continue
        close()
        in_link, heading = False, len(name) == 2 and name[0] == "h" and name[1].isdigit() and not tag[1]
        if name not in _NESTED:
            continue
        if tag[1]:
            if any(e[0] == name for e in nested):
                while nested.pop()[0] != name:
                    pass
        else:
            if name == "body" and nested[-1][0] == "head":
                nested.pop()
            _, dropped, article = nested[-1]
            labels = " ".join(filter(None, (x for m in _LABELS.findall(tag[3]) for x in m))) if tag[3] else ""
            aside = name in _DROPPED or name == "header" and not article or name not in ("body", *_ARTICLE) and _ASIDE.search(labels)
            if name in _ARTICLE:
                articles += 1
                article = articles
            nested.append((name, bool(dropped or aside or tag[3] and _HIDDEN.search(tag[3])), article))
    add(html[at:])
    close()
    return found


def _judged(block: Block) -> bool | None:
    """Whether the block is main text, or None if it is too short to tell."""
    if block.linked > LINKED * len(block.text):
        return False
    if len(block.text) < SHORT:
        return None
    words = block.text.lower().split()
    return bool(block.article) or sum(w.strip(".,;:!?") in _STOPS for w in words) >= PROSE * len(words)


def _nearest(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give each open block the label of its nearest decided neighbour, or of the next one if it is a heading."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    result = []
    for i, label in enumerate(labels):
        if label is None:
            k = bisect_left(decided, i)
            before, after = decided[max(k - 1, 0) : k], decided[k : k + 1]
            near = after if found[i].heading and after else before + after
            least = min((abs(j - i) for j in near), default=0)
            label = not near or any(labels[j] for j in near if abs(j - i) == least)
        result.append(bool(label))
    return result


def main_text(html: str | None) -> str:
    """The blocks of main text, joined by empty lines.

    An open block becomes main text if the nearest decided blocks before and after it, in the same article
    element or outside all, are; a heading goes with what follows.  Where there is none on a side, being in an article element counts instead.
    On a page without article elements, an open block goes with the nearest decided one; if all are open, all are main text.
    """
    found = blocks(html or "")
    labels = [_judged(b) for b in found]
    if not any(b.article for b in found):
        labels = _nearest(found, labels)
    sides = []
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        side, last, place = [False] * len(found), False, -1
        for i in order:
            if found[i].article != place:
                place, last = found[i].article, bool(found[i].article)
            if labels[i] is not None and not (found[i].article and labels[i] is False):
                last = labels[i]
            side[i] = last
        sides.append(side)
    kept = (b.text for b, label, before, after in zip(found, labels, *sides) if (label if label is not None else after and (before or b.heading)))
    return "\n\n".join(kept)


def _texts(pages: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array([main_text(p) for p in pages.to_pylist()], pa.string())], ["text"])


def extract_text(pages: DataFrame, html_column: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """(row, found): the page's columns (those in ``keep``) and a struct with its main text.

    The text is empty for null and empty pages and for pages without main text.  Pages that break off are read to their end.
    """
    return annotate(pages, html_column, _texts, "text string", keep)
