"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by the path of tags that leads to them. Article text
has paths with much text and punctuation and few links per block. These ratios
are smoothed over neighbouring blocks, fused with the path's own, and compared
with a threshold; the element that holds the chosen blocks is the article, and
all its blocks are its text, short ones too.

Menus, forms and the like never count, nor do elements named after adverts,
sidebars or comments, unless nearly all text of the page lies in them. Names
that articles use as well, such as headers and notices, only keep a block from
being chosen: inside the article they stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticktape.llm.common import pages

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr br img".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_ASIDE = set("script style noscript template head title nav footer aside form button select textarea menu dialog iframe object svg "
             "canvas audio video".split())
_ARTICLE = {"article", "main"}
#: Names of what is no part of an article, as a whole class or as a part of it that hyphens set off.
_SIDE = re.compile(
    r"(?:^|\s)(?!(?:no|non|has|with|without|hide)[_-]|\S*content)(?:[^\s_-]+[_-])*(?:ads?|advert\w*|sponsor\w*|banners?|promo\w*|sidebars?|menus?|nav|navbar|"
    r"navigation|breadcrumbs?|cookies?|consent|gdpr|popups?|modals?|comments?|commentlist|disqus|repl(?:y|ies)|respond|related|recommend\w*|"
    r"share|sharing|social|subscribe|subscription|newsletter|signup|login|search|widgets?|pagination|pager|complementary)(?:[_-]\S*)?(?=\s|$)", re.I)
_PERHAPS = re.compile(r"(?:^|[\s_-])(?:headers?|footers?|masthead|notices?|notifications?|alerts?|overlay|copyright|legal|toolbar|contentinfo|banner)(?:$|[\s_-])", re.I)
#: Share of a page's text from which on the name of an element means nothing.
_NEARLY_ALL = 0.9
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")

#: A tag that the end of a cut page leaves open.
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class _Page(HTMLParser):
    """Elements in the order of the page and the blocks of text in them.

    Elements are numbers. Each has its parent, the number of its tag path, and
    whether it is aside (1), perhaps aside (2) or an article element (4).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.path, self.kind = [-1], [0], [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int]] = [("", 0)]
        self.opened: dict[str, int] = defaultdict(int)
        self.bodies = {0}  # elements that hold the whole page
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.words: list[str] = []
        self.link = self.link_chars = self.ignored = 0

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.link_chars))
        self.words.clear()
        self.link_chars = 0

    def pop(self) -> str:
        tag, _ = self.open.pop()
        self.opened[tag] -= 1
        self.ignored -= tag in _ASIDE
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.link += tag == "a"
            if tag in ("br", "img"):
                self.words.append(" ")
            return
        self.flush()
        closes = _CLOSES.get(tag, set()) | {"p"}
        while self.open[-1][0] in closes:
            self.pop()
        if tag in _EMPTY:
            return
        named = dict(attrs)
        marks = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
        kind = 4 if tag in _ARTICLE else 0
        if tag not in ("html", "body", "article", "main"):
            kind |= "hidden" in named or named.get("aria-hidden") == "true" or bool(_SIDE.search(marks))
            kind |= 2 * (tag == "header" or bool(_PERHAPS.search(marks)))
        above = self.open[-1][1]
        self.parent.append(above)
        self.path.append(self.paths.setdefault((self.path[above], f"{tag}.{marks}"), len(self.paths) + 1))
        self.kind.append(kind)
        if tag in ("html", "body"):
            self.bodies.add(len(self.parent) - 1)
        self.open.append((tag, len(self.parent) - 1))
        self.opened[tag] += 1
        self.ignored += tag in _ASIDE

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.link = max(0, self.link - (tag == "a"))
        elif self.opened[tag]:
            self.flush()
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.ignored:
            self.words.append(data)
            if self.link:
                self.link_chars += len(data.strip())

    def settle(self) -> list[int]:
        """What holds for each element from all around it, and the last element inside each."""
        size, last = [0] * len(self.parent), list(range(len(self.parent)))
        for element, text, _ in self.blocks:
            size[element] += len(text)
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
            last[self.parent[i]] = max(last[self.parent[i]], last[i])
        for i in range(1, len(size)):
            own = self.kind[i] & 4 if size[i] >= _NEARLY_ALL * size[0] else self.kind[i]
            self.kind[i] = own | self.kind[self.parent[i]]
        return last


def _ratios(page: _Page, blocks: list[tuple[int, str, int]]) -> list[float]:
    """How much each block looks like article text."""
    sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for element, text, linked in blocks:
        total = sums[page.path[element]]
        total[0] += max(0, len(text) - linked)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    own = [length / n * (1 + signs / n) for length, signs, n in (sums[page.path[element]] for element, _, _ in blocks)]
    padded = [own[0], *own, own[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]
    return [(a * b) ** 0.5 for a, b in zip(own, smooth)]


def _common(page: _Page, first: int, last: int) -> int:
    """The innermost element that holds two others, and so all between them."""
    while first != last:
        first, last = min(first, last), page.parent[max(first, last)]
    return first


def main_text(html: str | None, strictness: float = 0.5) -> str:
    """The article of a page, its blocks joined by an empty line; empty where there is none."""
    page = _Page()
    page.feed(_CUT_TAG.sub("", html or ""))
    page.close()
    page.flush()
    last = page.settle()
    blocks = [b for b in page.blocks if not page.kind[b[0]] & 1]
    sure = [b for b in blocks if not page.kind[b[0]] & 2] or blocks
    if not sure:
        return ""
    ratios = _ratios(page, sure)
    threshold = strictness * sum(ratios) / len(ratios)
    chosen = [b for b, r in zip(sure, ratios) if r >= threshold]

    # The article is the innermost element that holds all of the chosen text, or all that the page itself marks as article.
    marked = [b for b in chosen if page.kind[b[0]] & 4]
    if sum(len(text) for _, text, _ in marked) >= 0.8 * sum(len(text) for _, text, _ in chosen):
        chosen = marked
    around = {max(page.parent[element], 0) for element, _, _ in chosen}
    article = _common(page, min(around), max(around))
    while page.kind[article] & 4 and page.kind[page.parent[article]] & 4:
        article = page.parent[article]
    inside = sure if article in page.bodies else blocks
    return "\n\n".join(text for element, text, _ in inside if article <= element <= last[article])


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(table: DataFrame) -> DataFrame:
    """page_id, url, text (empty without an article or html) and n_chars of every page."""
    return (table.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .select("page_id", "url", _main_texts("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_main_text(pages(spark, tables_dir))
