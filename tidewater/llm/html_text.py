"""Main text of web pages, from parser events and text-to-tag ratios.

Each block element is a line with a ratio: its characters per tag, links counting as tags
only. The ratios are smoothed with a Gaussian, and lines above a threshold are content.
They point out the page's content region: its article or, without one, the element around
these lines. Everything in it that isn't navigation, an advert or the like is kept, so short
paragraphs of the article survive.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.frames import table

# Elements that never hold article text.
NOISE_TAGS = frozenset(
    "aside button dialog embed footer form head iframe input menu nav noscript object script select style svg template textarea title".split()
)
# Words in class, id and role that mark an element as something beside the article.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice popup promo related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Within an article, other names are ordinary: a heading's anchor, a notice. There, a name marks
# noise only if it has one of these and at most PART_NAMES besides. So do the ids of sections.
ARTICLE_NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments complementary disqus nav navbar navigation newsletter "
    "popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe".split()
)
PART_NAMES = frozenset(
    "area article articles bar block box button buttons comment container content form icons item items links list post posts "
    "section slot thread widget wrapper".split()
)
# A comment in highlighted code is part of the article, but a block named so is a reader's.
BLOCK_NOISE_NAMES = ARTICLE_NOISE_NAMES | {"comment"}
# Their ids are anchors to link to.
ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
# These hold the whole page, whatever their names say.
PAGE_TAGS = frozenset(("html", "body", "main"))
ARTICLE_TAGS = frozenset(("article", "main"))
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHITE_SPACE = re.compile(r"\s+")
NAME = re.compile(r"[a-z0-9]+")

# Weights of a Gaussian with a standard deviation of one line, three lines to either side.
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2)
SMOOTHING /= SMOOTHING.sum()


class _Lines(HTMLParser):
    """Collects a line for each block: its text, characters outside links, tags and article.

    Text in elements that aren't part of an article is left out as it streams by.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, whether to leave it out, article, first line
        self.spans: list[tuple[int, int]] = []  # first line and end of each element with several lines
        self.parts: list[str] = []
        self.plain = self.tags = self.articles = self.links = 0
        self.mains: set[int] = set()  # articles that are only a main element so far

    def end_line(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.plain, self.tags, self.open[-1][2] if self.open else 0))
        self.parts, self.plain, self.tags = [], 0, 0

    def is_noise(self, tag: str, attrs: list[tuple[str, str | None]], article: int) -> bool:
        if tag in NOISE_TAGS or (tag == "header" and not article):
            return True
        if not attrs:
            return False
        if any(name == "hidden" for name, _ in attrs):
            return True
        judged = ("class", "role") if tag in ANCHOR_TAGS else ("class", "id", "role")
        given = {name: (value or "").lower() for name, value in attrs if name in judged}
        marks = ARTICLE_NOISE_NAMES if tag in INLINE_TAGS else BLOCK_NOISE_NAMES

        def is_marked(names: str) -> bool:
            each = (set(NAME.findall(name)) for name in names.split())
            return any(not marks.isdisjoint(parts) and parts <= marks | PART_NAMES for parts in each)

        if article:
            return is_marked(" ".join(given.values()))
        if tag == "section" and is_marked(given.pop("id", "")):
            return True
        return not NOISE_NAMES.isdisjoint(NAME.findall(" ".join(given.values())))

    def close_from(self, i: int) -> None:
        if any(tag not in INLINE_TAGS for tag, *_ in self.open[i:]):
            self.end_line()
        self.links -= sum(tag == "a" for tag, *_ in self.open[i:])
        end = len(self.lines)
        self.spans += [(first, end) for *_, first in self.open[i:] if end - first > 1]
        del self.open[i:]

    def innermost_block(self) -> int:
        i = len(self.open) - 1
        while i >= 0 and self.open[i][0] in INLINE_TAGS:
            i -= 1
        return i

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            block = self.innermost_block()
            # A paragraph, and the head, may go without an end tag.
            if block >= 0 and (self.open[block][0] == "p" or (self.open[block][0] == "head" and tag not in HEAD_TAGS)):
                self.close_from(block)
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, noise, article, _ = self.open[-1] if self.open else ("", False, 0, 0)
        if tag in ARTICLE_TAGS and (not article or (tag == "article" and article in self.mains)):
            self.articles += 1
            article = self.articles
            if tag == "main":
                self.mains.add(article)
        self.links += tag == "a"
        self.open.append((tag, tag not in PAGE_TAGS and (noise or self.is_noise(tag, attrs, article)), article, len(self.lines)))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        # The end of an inline element closes nothing outside its block.
        least = self.innermost_block() if tag in INLINE_TAGS else -1
        for i in range(len(self.open) - 1, least, -1):
            if self.open[i][0] == tag:
                return self.close_from(i)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.plain += 0 if self.links else len(data)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    parser.close_from(0)
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([plain / (1 + tags) for _, plain, tags, _ in lines])
    smooth = np.convolve(np.pad(ratios, 3), SMOOTHING, "valid")
    content = np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))
    within: dict[int, int] = {}
    for i in content:
        within[lines[i][3]] = within.get(lines[i][3], 0) + len(lines[i][0])
    article = max(within, key=within.__getitem__)
    if article and 2 * within[article] >= sum(within.values()):
        return "\n".join(text for text, *_, region in lines if region == article)
    around = [(end - first, first, end) for first, end in parser.spans if first <= content[0] and content[-1] < end]
    _, first, end = min(around, default=(0, 0, len(lines)))
    return "\n".join(text for text, *_ in lines[first:end])


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """Main text of each page; null and empty pages have an empty text."""
    return html.map(main_text, na_action=None)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
