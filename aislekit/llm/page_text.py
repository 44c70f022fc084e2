"""Main text of web pages, by comparing pages of a site with their neighbours.

A page becomes lines of text, one per block, each with the region it stands
in. Marked regions decide where they can: menus, footers, forms, adverts or
comments are dropped, and the lines of an article stay. What lies in neither
is compared with the page nearest by URL path on the same host: the pages'
lines are aligned by their longest common subsequence, and lines that both
pages share belong to the site, not to the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.session import ship_package

BLANKS = re.compile(r"\s+")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head title script style noscript template nav footer aside button select textarea input dialog menu iframe object svg canvas".split())
# Words in class, id or role that mark a region as not part of the article.
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|banner|cookies?|consent|notices?|newsletter|subscribe|popup|modal|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|header|masthead|comments?|discussion|replies|respond|share|sharing|social|related|recommended|widget|search|complementary|contentinfo)(?:$|[\s_-])"
)
# Inside an article only names that stand alone, or name adverts, mark a region:
# "entry-header" or "has-sidebar" may hold the headline or the whole text.
DROPPED_IN_ARTICLE = re.compile(
    r"(?:^|\s)(?:cookies?|consent|newsletter|subscribe|popup|modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|comments?|discussion|replies|respond|share|sharing|social|related|recommended|widget|search"
    r"|complementary|contentinfo)(?:$|\s)|(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?)(?:$|[\s_-])"
)
BOILERPLATE, OPEN, ARTICLE, COMPARED = 0, 1, 2, 3  # COMPARED: in an article, but perhaps the site's
COPY_SHARE = 0.9  # pages that share more than this are copies, which tell nothing about the site


class _Lines(HTMLParser):
    """Collects ``(region, text)`` lines. An end tag closes everything opened
    since its start tag; one without a start tag is ignored. A region dropped
    by its name is kept after all when an article begins inside it, and so is a
    form, which may also hold the page's main heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, tuple[int, ...]]] = []  # the last: named regions around the line
        self.words: list[str] = []
        self.open: list[tuple[str, int, tuple[int, ...]]] = []
        self.n_named = 0
        self.forms: set[int] = set()
        self.kept: set[int] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` up to its end, whatever it holds."""
        return self.parse_bogus_comment(i)

    @property
    def region(self) -> int:
        return self.open[-1][1] if self.open else OPEN

    @property
    def named(self) -> tuple[int, ...]:
        return self.open[-1][2] if self.open else ()

    def end_line(self) -> None:
        text = BLANKS.sub(" ", "".join(self.words)).strip()
        if text:
            self.lines.append((self.region, text, self.named))
        self.words = []

    def handle_starttag(self, tag, attrs) -> None:
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else ""
        region, named = self.region, self.named
        if region == BOILERPLATE and tag in ("article", "main") and next(t for t, r, _ in self.open if r == BOILERPLATE) in ("nav", "header"):
            region = OPEN  # their end tag is missing, no article stands in them
        if tag == "h1":  # whole pages may stand in a form
            self.kept |= self.forms.intersection(named)
        if region != BOILERPLATE:
            in_article = region in (ARTICLE, COMPARED)
            if tag in DROPPED or (tag == "header" and not in_article):
                region = BOILERPLATE
            elif tag in ("article", "main"):
                region = ARTICLE
                self.kept.update(named)
            elif tag == "form":
                self.n_named += 1
                self.forms.add(self.n_named)
                named = (*named, self.n_named)
            elif names and tag not in ("html", "body") and DROPPED_NAMES.search(names):
                if in_article and not DROPPED_IN_ARTICLE.search(names):
                    region = COMPARED
                else:
                    self.n_named += 1
                    named = (*named, self.n_named)
        if tag == "br":
            self.words.append(" ")
        elif tag not in INLINE or (region, named) != (self.region, self.named):
            self.end_line()
        if tag not in VOID:
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:  # their end tags may be missing
                outer = self.named
                self.open.pop()
                if region != BOILERPLATE and named == outer:
                    region, named = self.region, self.named
            self.open.append((tag, region, named))

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), -1)
        if at < 0:
            return
        outer = self.open[at - 1][1:] if at else (OPEN, ())
        if tag not in INLINE or outer != (self.region, self.named):
            self.end_line()
        del self.open[at:]

    def handle_data(self, data) -> None:
        self.words.append(data)


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """The page's blocks in order, each with its region."""
    parser = _Lines()
    html = html or ""
    comment = html.rfind("<!--")
    if comment >= 0 and html.find("-->", comment) < 0:  # without an end, it lasts to the end of the page
        html = html[:comment]
    parser.feed(html)
    parser.close()
    parser.end_line()
    return [(region, text) for region, text, named in parser.lines if region != BOILERPLATE and parser.kept.issuperset(named)]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of the two lists."""
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    x, y = a[first:], b[first:]
    common = set(x) & set(y)  # other lines are in no common subsequence
    rows = [(i, line) for i, line in enumerate(x) if line in common]
    columns = [line for line in y if line in common]
    best = [[0] * (len(columns) + 1)]
    for _, line in reversed(rows):
        below, row = best[-1], [0] * (len(columns) + 1)
        for j in range(len(columns) - 1, -1, -1):
            row[j] = below[j + 1] + 1 if line == columns[j] else max(below[j], row[j + 1])
        best.append(row)
    best.reverse()
    found, j = set(range(first)), 0
    for k, (i, line) in enumerate(rows):
        while j < len(columns) and best[k][j] == best[k][j + 1]:
            j += 1
        if j < len(columns) and line == columns[j] and best[k][j] == best[k + 1][j + 1] + 1:
            found.add(first + i)
            j += 1
    return found


def without_site_lines(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]]) -> list[str]:
    """The page's lines that are in its article or not on its neighbour."""
    if all(region == ARTICLE for region, _ in lines):
        return [text for _, text in lines]
    shared = shared_lines([t for _, t in lines], [t for _, t in neighbour])
    size = sum(len(t) for _, t in lines)
    if sum(len(lines[i][1]) for i in shared) > COPY_SHARE * size:
        shared = set()
    return [text for i, (region, text) in enumerate(lines) if region == ARTICLE or i not in shared]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row: the main text's blocks in page
    order, joined by line breaks.

    Pages are spread in ranges of host and path, so a host of any size is
    shared by many tasks; a page is compared with the one before it, the first
    of a range with the one after it. A page alone on its host keeps all lines
    outside marked regions. Null or empty html gives an empty text; a null url
    counts as a host of its own. Further columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://[^/?#]*([^?#]*)", 1), F.lit(""))
    near = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    near = near.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = waiting = None  # (page_id, url, host, lines)

        def text(page, *others):
            beside = next((o[3] for o in others if o is not None and o[2] == page[2]), [])
            return page[0], page[1], "\n".join(without_site_lines(page[3], beside))

        for batch in batches:
            rows = []
            for page_id, url, html, host in zip(batch["page_id"], batch["url"], batch["html"], batch["host"]):
                page = (page_id, url, host, page_lines(html))
                if waiting is not None:
                    rows.append(text(waiting, before, page))
                    before = waiting
                waiting = page
            yield pd.DataFrame(rows, columns=["page_id", "url", "text"])
        if waiting is not None:
            yield pd.DataFrame([text(waiting, before)], columns=["page_id", "url", "text"])

    return near.mapInPandas(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
