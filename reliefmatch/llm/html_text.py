"""Main text of web pages by their line-block distribution.

Markup is stripped so that every block element starts a new line. Lines of menus,
adverts, forms, comments and the like weigh nothing, as do lines made of links. Text
lengths are summed over a sliding window of lines: a stretch of text begins where the
sums surge and ends where they dive. The longest stretch is the main text, together with
all that stands in the same elements. Text in an article element needs no surge and
weighs more, but does not rule out longer text elsewhere.

A class name alone says little. One that covers most of the page's text is ignored, and
ordinary words such as "related" count only with support from an element's links or position.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3          # lines per block of the distribution
SURGE = 90          # characters in a window that start a stretch outside an article element; on short pages fewer
SECTION = 60        # characters from which an element with a doubtful name can be a section of the text
ARTICLE_WEIGHT = 3  # a stretch in an article element counts as so many times its length

# Elements whose content is never text of the page, skipped up to their end tag.
OPAQUE = "script|style|noscript|template|svg|iframe|object|select|textarea|title|button|annotation|canvas|video|audio"
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
# Elements that are closed explicitly, so that what they hold can be told from what follows.
CONTAINERS = frozenset("""article aside blockquote body details dialog div dl fieldset figure footer form head header main
menu nav ol section table ul""".split())
BOILERPLATE = frozenset("aside dialog footer head menu nav".split())
FORMS = frozenset(["fieldset", "form"])
ARTICLE = frozenset(["article", "main"])
# Words in class, id or role that mark a container as something other than the article.
MARKERS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter
outbrain pagination popup promo promotion sidebar signup sponsor sponsored subscribe taboola toolbar""".split())
# Words that also name sections of an article.
DOUBTFUL = frozenset("""notice notices notification recommended related search share sharing social subscription widget
widgets""".split())

# Readers' comments are often longer than the article, so length does not make them the main text.
COMMENTS = frozenset(["comment", "comments", "disqus"])

# A quote opens a value only right after an equals sign; elsewhere it is a character like any other.
_INSIDE = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({OPAQUE})\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_INSIDE})>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z",
    re.IGNORECASE | re.DOTALL)
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
# Names such as has-sidebar describe the layout of a page, not the element itself.
_LAYOUT = re.compile(r"[\"']?(?:has|no|with|without)[-_]")


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is never part of the main text, however long it is."""
    return (name in BOILERPLATE or (name == "header" and not in_article)
            or (name != "body" and _HIDDEN.search(attributes) is not None))


def _names(name: str, attributes: str) -> set[str]:
    """What speaks against an element as part of the main text: that it is a form, and words of its names."""
    if name == "body":
        return set()
    marked = {w for m in _MARKED.findall(attributes) for name in m.lower().split()
              for w in _WORD.findall(name) if not _LAYOUT.match(name)}
    return marked & (MARKERS | DOUBTFUL) | ({"<form>"} if name in FORMS else set())


class Container(NamedTuple):
    """An open element, and what holds for everything inside it."""

    name: str
    number: int
    skipped: bool
    article: int                              # number of the innermost article element, or 0
    doubts: frozenset[tuple[str, int, int]]   # word, the element named so, and the element around that


class Line(NamedTuple):
    text: str
    linked: int  # characters in links
    within: Container

    @property
    def size(self) -> int:
        """Its length; nothing for lines of links outside an article."""
        return 0 if 2 * self.linked > len(self.text) and not self.within.article else len(self.text)


def lines_of(page: str) -> tuple[list[Line], dict[int, int]]:
    """The page's lines in order, without those of boilerplate, and the article around each article element."""
    lines: list[Line] = []
    text: list[str] = []
    linked: list[str] = []
    here = Container("", 0, False, 0, frozenset())
    stack, opened, numbers, around = [here], Counter(), count(1), {}
    in_link = False

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        if line and not here.skipped:
            lines.append(Line(line, len(" ".join(html.unescape("".join(linked)).split())), here))
        text.clear()
        linked.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
            if in_link:
                linked.append(text[-1])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not token[2]
        elif name in BLOCKS:
            end_line()
            if name not in CONTAINERS:
                continue
            if not token[2]:
                number = next(numbers)
                skipped = here.skipped or _is_boilerplate(name, token[4], here.article > 0)
                article = number if name in ARTICLE and not skipped else here.article
                around.setdefault(article, here.article)
                # A word counts for the outermost of the elements named so.
                new = _names(name, token[4]).difference(word for word, *_ in here.doubts)
                doubts = here.doubts | {(word, number, here.number) for word in new}
                here = Container(name, number, skipped, article, doubts)
                stack.append(here)
                opened[name] += 1
            elif opened[name]:
                closed = ""
                while closed != name:
                    closed = stack.pop().name
                    opened[closed] -= 1
                here = stack[-1]
    text.append(page[at:])
    end_line()
    return lines, around


def _undoubted(lines: list[Line]) -> list[Line]:
    """The lines left once the names of elements have been weighed.

    A word that holds for most of the running text says nothing, unless it
    is a clear one and an article element has text without it; one for comments
    only if hardly any text is left without it. A doubtful word also
    says nothing about an element that has running text of its own and
    stands among undoubted text.
    """
    weight = [line.size * (ARTICLE_WEIGHT if line.within.article else 1) for line in lines]
    total, held = sum(weight), Counter()
    length, links, beside = Counter(), Counter(), Counter()
    for line, size in zip(lines, weight):
        for word in {word for word, *_ in line.within.doubts}:
            held[word] += size
        for number in {number for _, number, _ in line.within.doubts}:
            length[number] += len(line.text)
            links[number] += line.linked
        if not line.within.doubts:
            beside[line.within.number] += line.size
    article = any(line.within.article and not line.within.doubts for line in lines)

    def counts(word: str, number: int, parent: int) -> bool:
        if 2 * held[word] > total and (word not in COMMENTS or total - held[word] < SURGE) and (
                word in DOUBTFUL or not article):
            return False
        section = length[number] >= SECTION and 2 * links[number] <= length[number] and beside[parent] > 0
        return word not in DOUBTFUL or not section

    return [line for line in lines if not any(counts(*doubt) for doubt in line.within.doubts)]


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks, white space evened out, joined by blank lines."""
    lines, around = lines_of(page or "")
    lines = _undoubted(lines)
    sizes = np.array([line.size for line in lines], dtype=np.int64)
    if not sizes.any():
        return ""
    sums = np.convolve(sizes, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1:]  # of the window that begins at each line
    surge = min(SURGE, sums.max() / 2)
    stretches: list[list[int]] = []
    previous = None  # the article of the stretch that is open
    for i, line in enumerate(lines):
        if sums[i] == 0 or line.within.article != previous:
            previous = None
        if previous is None and sizes[i] and (line.within.article or sums[i] >= surge):
            stretches.append([])
            previous = line.within.article
        if previous is not None:
            stretches[-1].append(i)

    articles = Counter()
    for line, size in zip(lines, sizes.tolist()):
        articles[line.within.article] += size
    del articles[0]
    plain = [s for s in stretches if not lines[s[0]].within.article]
    longest = max(plain, key=lambda s: sizes[s].sum(), default=[])
    article, length = max(articles.items(), key=lambda found: found[1], default=(0, 0))
    if length * ARTICLE_WEIGHT >= sizes[longest].sum():
        # The article with what surrounds it in outer ones; articles inside it are comments or teasers.
        parts = set()
        while article:
            parts.add(article)
            article = around[article]
        return "\n\n".join(line.text for line in lines if line.within.article in parts)
    elements = {lines[i].within.number for i in longest if sizes[i]}
    kept = {i for s in plain if 3 * sizes[s].sum() >= sizes[longest].sum() for i in s if sizes[i]}
    return "\n\n".join(line.text for i, line in enumerate(lines) if i in kept or line.within.number in elements)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` of every page with ``text``, its main text, and ``n_chars``, its code points.

    A null or empty page, or one without running text, gives an empty text.
    Repeated rows are treated alike; an empty table gives no rows.
    Cut-off pages and unclosed elements are read as far as they go. Columns
    not named in ``keep`` are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(page) for page in batch["page_html"]]
            yield batch.drop(columns="page_html").assign(text=found, n_chars=[len(t) for t in found])

    kept = [pages.schema[c] for c in keep]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "text string, n_chars long"
    return pages.select(*keep, F.col(html_col).alias("page_html")).mapInPandas(extract, schema)
