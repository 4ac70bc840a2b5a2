"""Extract the main text of web pages from streaming parser events.

The page is read as a sequence of lines, one per block of text. Each line's
ratio of text to tags is smoothed with a Gaussian over its neighbours, and lines
above a threshold form the content clusters. The article is what the page's
article elements hold, if that is most of the clusters' text; else it is the smallest
division around all clusters, without article elements that hold none, such as teasers.
All its lines are the result, short ones such as headings included. Elements that are
never content (menus, forms, adverts, comments and the like) are left out: by their tag as
they stream by, by their name unless they hold most of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Words in classes, ids and roles that say the same, between hyphens or underscores.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words after these name what an element has beside its text, or lacks.
BESIDE = frozenset("has no with without".split())
#: Names of page headers; inside an article they hold its title.
HEADER_NAMES = frozenset("header masthead site-header".split())
#: Elements that hold an article as a whole.
ARTICLES = frozenset(("article", "main"))
#: Open elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Line:
    """One block of text: its pieces, its tags and the elements it lies in."""

    holder: int
    text: list[tuple[int, str]] = field(default_factory=list)  # named element, piece
    tags: int = 1


def name_words(value: str) -> set[str]:
    """Whole names in a class, id or role, and their words up to one of BESIDE."""
    words = set()
    for name in value.lower().replace("_", "-").split():
        words.add(name)
        for word in name.split("-"):
            if word in BESIDE:
                break
            words.add(word)
    return words


class LineReader(HTMLParser):
    """Collects the lines outside the elements that are left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, left out, nearest article or division, named element
        self.counts: Counter[str] = Counter()  # open elements by tag
        self.lines: list[Line] = [Line(0)]
        self.articles: set[int] = set()
        self.parents = [0]  # of each article or division; 0 is the page
        self.named = [0]  # the same of each element with a name that is left out

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self._close()
        above = self.open[-1] if self.open else ("", False, 0, 0)
        _, left_out, holder, name = above
        in_article = holder in self.articles
        if not left_out:
            left_out = tag in LEFT_OUT or (tag == "header" and not in_article)
            named = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
            in_header = not in_article and any(HEADER_NAMES.intersection(v.replace("_", "-").split()) for v in named)
            if tag not in ("html", "body") and (in_header or any(LEFT_OUT_NAMES & name_words(v) for v in named)):
                self.named.append(name)
                name = len(self.named) - 1
        if not in_article and (tag in ARTICLES or tag in ("div", "section", "td")):
            self.parents.append(holder)
            holder = len(self.parents) - 1
            if tag in ARTICLES:
                self.articles.add(holder)
        if tag not in VOID:
            self.open.append((tag, left_out, holder, name))
            self.counts[tag] += 1
        self._mark(tag, holder)

    def handle_endtag(self, tag):
        if self.counts[tag]:
            while self._close() != tag:
                pass
        self._mark(tag, self.open[-1][2] if self.open else 0)

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self.counts[tag] -= 1
        return tag

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.lines[-1].text.append((self.open[-1][3] if self.open else 0, data))

    def kept_names(self) -> set[int]:
        """Named elements that hold most of the text, and 0.

        What counts is the text of the article elements, unless more lies outside both
        them and all named elements; then it is the page's.
        """
        page, articles = [0] * len(self.named), [0] * len(self.named)
        for line in self.lines:
            for name, piece in line.text:
                size = len(piece) - piece.count(" ")
                page[name] += size
                articles[name] += size * (line.holder in self.articles)
        loose = page[0] - articles[0]
        for name in range(len(self.named) - 1, 0, -1):
            page[self.named[name]] += page[name]
            articles[self.named[name]] += articles[name]
        sizes = articles if articles[0] and articles[0] >= loose else page
        kept = {0}
        for name in range(1, len(self.named)):
            if self.named[name] in kept and 2 * sizes[name] > sizes[0]:
                kept.add(name)
        return kept

    def _mark(self, tag: str, holder: int) -> None:
        if tag in BLOCKS:
            if self.lines[-1].text:
                self.lines.append(Line(holder))
            self.lines[-1].holder = holder
        self.lines[-1].tags += 1


def content_lines(ratios: np.ndarray, width: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Lines whose text-to-tag ratio exceeds the spread of all, or half the best one: smoothed, and as it is."""
    reach = int(np.ceil(3 * width))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach : reach + len(ratios)]
    least = min(smooth.std(), smooth.max() / 2)
    return smooth >= least, ratios >= least


def around(holders: set[int], parents: list[int]) -> set[int]:
    """The smallest holder around all of ``holders``, and every holder within it."""
    left = set(holders)
    # A holder's number is higher than its parent's.
    for holder in range(len(parents) - 1, 0, -1):
        if len(left) > 1 and holder in left:
            left.remove(holder)
            left.add(parents[holder])
    inside = left
    for holder in range(1, len(parents)):
        if parents[holder] in inside:
            inside.add(holder)
    return inside


def main_text(html: str | None) -> str:
    """The article's text: white space as single spaces, blocks in page order."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    names = reader.kept_names()
    lines = [(line, text) for line in reader.lines if (text := " ".join("".join(piece for name, piece in line.text if name in names).split()))]
    if not lines:
        return ""
    content, dense = content_lines(np.array([len(text) / line.tags for line, text in lines]))
    chosen = [(line.holder, len(text)) for (line, text), is_content in zip(lines, content) if is_content]
    holders = {holder for holder, _ in chosen}
    if 2 * sum(size for holder, size in chosen if holder in reader.articles) > sum(size for _, size in chosen):
        kept = reader.articles & holders
    else:
        teasers = reader.articles - {line.holder for (line, _), is_dense in zip(lines, dense) if is_dense}
        kept = around(holders - teasers or holders, reader.parents) - teasers
    return " ".join(text for line, text in lines if line.holder in kept)


def extract_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``to``.

    Null and empty pages, and pages without an article, give an empty text. A
    column ``to`` of the input is replaced; all others stay.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn(to, F.pandas_udf(extract, "string")(F.col(html)))
