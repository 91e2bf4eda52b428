"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters for each tag, lowered where much of
its text is links. The densities of an element's children add up to its density sum, which
is largest where an article's paragraphs hang. The lowest density on the way from there up
to the body tells which other parts are dense enough to belong to the text. If the largest
sum lies in an ``article`` element, that whole article is the text and nothing else.

Parts that name themselves as something else, by tag or class, are left out beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW = ("script", "style", "title", "textarea", "iframe", "xmp")  # hold text without markup
#: Elements that begin and end a block of text; all others run on within one.
BLOCKS = HEADINGS | frozenset(
    "html body main article section div p ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary hgroup header footer nav aside form "
    "fieldset hr".split())
#: Elements that never hold main text.
BESIDE_TAGS = frozenset(
    "title script style noscript template svg math iframe object canvas audio video nav footer aside "
    "menu dialog form button select textarea".split())
#: Words in a class, id or role that name a part beside the main text.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer masthead notice cookie cookies consent "
    "popup modal newsletter subscribe signup share sharing social related comment comments respond "
    "disqus complementary contentinfo banner search".split())
#: What a start tag ends by itself, and the elements this doesn't reach beyond.
SCOPES = frozenset("html body main article section div td th ul ol dl table blockquote".split())
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "a": ({"a"}, BLOCKS)}

#: A tag; a quoted attribute value may hold a closing bracket. Nothing is tried twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?>"[^"]*"|'[^']*')?|["'])*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
TEXT_END = re.compile("<[a-zA-Z/!?]")


def is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element names itself as something other than main text."""
    if tag in BESIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    names = [name for value in NAMES.findall(attributes) for name in value.strip("\"'").split()
             if not re.match(r"(?i)(no|has|with|without)[-_]", name)]
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
    return any(word.lower() in BESIDE_WORDS for word in words)


class Page:
    """The elements of a page in page order, and the text that may be main text.

    ``pieces`` holds (element, text), and None wherever a block begins or ends.
    """

    def __init__(self, html: str):
        self.tags, self.parents = ["html"], [0]
        self.open, self.open_tags = [0], Counter(["html"])
        self.beside = 0  # the open element that began a part beside the text; 0 if there is none
        self.pieces: list[tuple[int, str] | None] = []
        at = 0
        while at < len(html):
            markup = TEXT_END.search(html, at)
            end = markup.start() if markup else len(html)
            if end > at and not self.beside:
                self.pieces.append((self.open[-1], unescape(html[at:end])))
            at = self._read_markup(html, end) if markup else end

    def _read_markup(self, html: str, at: int) -> int:
        """Take in the tag or comment that begins at ``at``; returns where it ends.

        One without an end takes the rest of the page.
        """
        tag = TAG.match(html, at)
        if not tag:
            end = "-->" if html.startswith("<!--", at) else ">"
            found = html.find(end, at)
            return len(html) if found < 0 else found + len(end)
        name = tag[2].lower()
        if tag[1]:
            self._end_tag(name)
        else:
            self._start_tag(name, tag[3])
            if name in RAW:
                close = re.compile(f"</{name}", re.IGNORECASE).search(html, tag.end())
                return close.start() if close else len(html)
        return tag.end()

    def _end(self, tags: Collection[str], scopes: Collection[str]) -> None:
        """Close the innermost open element with one of ``tags``, unless a scope lies between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        place = len(self.open) - 1
        while place and self.tags[self.open[place]] not in tags:
            if self.tags[self.open[place]] in scopes:
                return
            place -= 1
        for element in self.open[max(place, 1):]:
            self.open_tags[self.tags[element]] -= 1
            if element == self.beside:
                self.beside = 0
            if self.tags[element] in BLOCKS:
                self.pieces.append(None)
        del self.open[max(place, 1):]

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body") and self.open_tags[tag]:
            return
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
            self.pieces.append(None)
        if tag in ENDS:
            self._end(*ENDS[tag])
        element = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        if tag == "br" and not self.beside:
            self.pieces.append((element, " "))
        if tag in VOID:
            return
        self.open.append(element)
        self.open_tags[tag] += 1
        if not self.beside and is_beside(tag, attributes, self.open_tags["article"] > 0):
            self.beside = element

    def _end_tag(self, tag: str) -> None:
        if tag in ("p", "li", "dt", "dd"):
            self._end({tag}, SCOPES)
        elif tag in BLOCKS or tag in BESIDE_TAGS:
            self._end({tag} - {"html", "body"}, ())
        else:
            self._end({tag}, BLOCKS)

    def densities(self) -> tuple[list[float], list[float]]:
        """The density of every element, and the sum of its block children's densities."""
        n = len(self.tags)
        chars, links, tags, link_tags = ([0] * n for _ in range(4))
        for element, text in filter(None, self.pieces):
            chars[element] += len(text) - text.count(" ")
        for i in range(n - 1, 0, -1):  # children come after their parents
            if self.tags[i] == "a":
                links[i], link_tags[i] = chars[i], tags[i]
            up = self.parents[i]
            chars[up] += chars[i]
            links[up] += links[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + (self.tags[i] == "a")
        density, sums = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            if chars[i]:
                odds = chars[i] / max(links[i], 1) * max(tags[i], 1) / max(link_tags[i], 1)
                linked = (chars[i] / max(chars[i] - links[i], 1) * links[i]
                          + links[0] / chars[0] * chars[i])
                density[i] = chars[i] / max(tags[i], 1) * log(odds) / log(1 + log(linked + e))
            sums[i] = max(sums[i], density[i])
            if i and self.tags[i] in BLOCKS:
                sums[self.parents[i]] += density[i]
        return density, sums

    def main_text(self) -> str:
        """The blocks of the main text, each on a line of its own."""
        density, sums = self.densities()
        path = [sums.index(max(sums))]
        while path[-1]:
            path.append(self.parents[path[-1]])
        articles = [i for i in path if self.tags[i] == "article"]
        top = articles[-1] if articles else path[0]
        above = set(path[path.index(top) + 1:])
        least = float("inf") if articles else min(density[i] for i in path)
        kept: list[bool] = []
        for i, (tag, up) in enumerate(zip(self.tags, self.parents)):
            if i == top or i in above:
                kept.append(i == top or not articles)
            elif up in above:
                kept.append(not articles and (tag in HEADINGS or tag not in BLOCKS or density[i] >= least))
            else:
                kept.append(kept[up])
        blocks, block = [], []
        for piece in [*self.pieces, None]:
            if piece is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif kept[piece[0]]:
                block.append(piece[1])
        return "\n".join(filter(None, blocks))


def main_text(html: Column) -> Column:
    """The main text of whole web pages, one block a line.

    White space within a block is one blank, and character references are decoded. Pages that
    are null or hold no main text give an empty text. Markup may be broken in any way; elements
    without an end reach as far as a browser would take them.
    """
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: Page(page).main_text() if page else "").astype(object)

    return F.pandas_udf(extract, "string")(html)
