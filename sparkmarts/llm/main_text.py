"""Main text of web pages by page differencing, checked against their markup.

A page becomes lines of text, one a block.  Pages are put in order of their URL's
path within each host, and the lines that a page shares with its nearest
neighbours, in a longest common subsequence, are the site's and not the page's.
The markup then corrects this: lines in menus, adverts and other parts that it
names go although no neighbour has them, and an ``article`` of the page's own
stays whole although neighbours share some of its lines.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.tables import map_rows, numbered, packed, saved, unpacked

# Elements without text for readers, and those that never hold an article's.
UNSEEN = set("head title script style template noscript svg iframe object".split())
SKIPPED = set("nav footer aside form button select textarea dialog".split())
SKIPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# Words in a class or id that name such a part.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices popup modal "
    "newsletter subscribe subscription paywall login signup sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination header masthead footer comment comments disqus reply replies respond share sharing social related recommended".split()
)
# Elements that end a line and do not belong to its text.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends an open one of its kind, unless one of these stands between them.
REPEATED = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
SITE, OPEN, MAIN, ARTICLE = range(-1, 3)
NEIGHBOURHOOD = 16


def _named(attributes: dict[str, str | None]) -> set[str]:
    """Words of the class and id, without names like ``has-sidebar`` that describe a page."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    names = [re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower() for n in names]
    return {w for n in names if not re.match(r"(has|with|no|without|is)[-_]", n) for w in re.split(r"[-_]+", n)}


class _Lines(HTMLParser):
    """Collects (rank, article, text) of each line; rank tells what the markup says about it.

    ``article`` counts a page's articles from 1 and is 0 outside of them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, str]] = []
        self.text: list[str] = []
        self.site: list[str] = []  # text of parts named as the site's, which may stand within a line
        self.open: list[tuple[str, int | None]] = [("", OPEN)]  # rank None: unseen
        self.tags: Counter[str] = Counter()
        self.articles = 0

    def end_line(self) -> None:
        around = next(rank for _, rank in reversed(self.open) if rank is not None and rank != SITE)
        for rank, parts in ((around, self.text), (SITE, self.site)):
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                self.lines.append((rank, self.articles if rank == ARTICLE else 0, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_implied("p", BLOCKS - {"p"})
        if tag in REPEATED:
            self.close_implied(tag, REPEATED[tag])
        if tag not in VOID:
            self.tags[tag] += 1
            self.open.append((tag, self.rank(tag, dict(attrs))))

    def rank(self, tag: str, attributes: dict[str, str | None]) -> int | None:
        above = self.open[-1][1]
        if above is None or tag in UNSEEN or "hidden" in attributes:
            return None
        if above == SITE or tag in SKIPPED or attributes.get("role") in SKIPPED_ROLES:
            return SITE
        if tag in ("html", "body"):
            return above
        names = _named(attributes)
        # An article's own header holds its title.
        if tag == "header" or names & SKIPPED_NAMES == {"header"}:
            return above if above == ARTICLE else SITE
        if names & SKIPPED_NAMES:
            return SITE
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            self.articles += above != ARTICLE
            return ARTICLE
        return max(above, MAIN) if tag == "main" or attributes.get("role") == "main" else above

    def close_implied(self, tag: str, until: set[str]) -> None:
        if self.tags[tag]:
            for name, _ in reversed(self.open):
                if name == tag:
                    return self.close_to(tag)
                if name in until:
                    return None
        return None

    def close_to(self, tag: str) -> None:
        while True:
            name = self.open.pop()[0]
            self.tags[name] -= 1
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.tags[tag]:
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        rank = self.open[-1][1]
        if rank is not None:
            (self.site if rank == SITE else self.text).append(data)


def seen_lines(html: str | None) -> tuple[list[tuple[int, int, str]], list[int]]:
    """Every line that readers see, and the places of those that may be main text."""
    page, end = _Lines(), (html or "").rfind(">") + 1
    page.feed((html or "")[:end])
    page.close()
    page.handle_data(unescape(re.sub(r"<[!/?a-zA-Z].*", "", (html or "")[end:], count=1, flags=re.DOTALL)))
    page.end_line()
    best = max((rank for rank, _, _ in page.lines), default=SITE)
    return page.lines, [i for i, (rank, _, _) in enumerate(page.lines) if rank == best != SITE]


def page_lines(html: str | None) -> tuple[bool, list[str]]:
    """Whether the markup names the page's article, and the lines of text that may belong to it."""
    lines, places = seen_lines(html)
    return all(lines[i][0] == ARTICLE for i in places), [lines[i][2] for i in places]


def _prefix_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``, 64 lines at a time."""
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    state = every
    for line in a:
        both = state & places.get(line, 0)
        state = (state + both | state - both) & every
    bits = np.frombuffer(state.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, bitorder="little")[: len(b)].astype(int)))


def shared_lines(a: list, b: list) -> list[bool]:
    """Which lines of ``a`` stand in a longest common subsequence with ``b``."""
    if len(a) < 2 or not set(a) & set(b):
        return [line in b for line in a]
    half = len(a) // 2
    lengths = _prefix_lengths(a[:half], b) + _prefix_lengths(a[half:][::-1], b[::-1])[::-1]
    cut = int(lengths.argmax())
    return shared_lines(a[:half], b[:cut]) + shared_lines(a[half:], b[cut:])


def own_marks(pages: list[list]) -> Iterator[list[bool]]:
    """Which lines of each page its two nearest neighbours in the list don't both share.

    Two neighbours are asked, as one may be a copy of the page.
    """
    for i, lines in enumerate(pages):
        near = sorted((j for j in range(max(i - 2, 0), min(i + 3, len(pages))) if j != i), key=lambda j: (abs(j - i), j))[:2]
        shared = [shared_lines(lines, pages[j]) for j in near]
        yield [not all(marks) for marks in zip(*shared, strict=True)] if near else [True] * len(lines)


def own_lines(pages: list[list]) -> Iterator[list]:
    """The lines that ``own_marks`` marks."""
    for lines, own in zip(pages, own_marks(pages), strict=True):
        yield [line for line, mark in zip(lines, own, strict=True) if mark]


def main_lines(lines: list[tuple[int, str]], own: list[bool]) -> list[str]:
    """The main text among (article, text) of lines, by which of them are the page's own.

    An article stays whole, as its lines may occur elsewhere too.  One that the
    neighbours share whole is the site's, such as a teaser, if another is mostly
    the page's own; else the neighbours are near copies of the page.
    """
    articles = defaultdict(list)
    for (article, _), mark in zip(lines, own, strict=True):
        articles[article].append(mark)
    told = any(article and 2 * sum(marks) > len(marks) for article, marks in articles.items())
    whole = {article for article, marks in articles.items() if article and (any(marks) or not told)}
    return [text for (article, text), mark in zip(lines, own, strict=True) if article in whole or mark]


def _digest(text: str, size: int) -> bytes:
    return blake2b(text.encode(), digest_size=size).digest()


def _address(url: str | None) -> tuple[str, str]:
    """Host and path of a URL."""
    try:
        parts = urlsplit(url or "")
    except ValueError:  # such as a broken IPv6 address
        return url or "", ""
    return parts.netloc.lower(), parts.path


def _difference(pages: DataFrame) -> DataFrame:
    """``host``, ``content`` and ``own`` (a mark for each line that may be main text)
    of each different page, compared in neighbourhoods of their hosts."""
    different = pages.groupBy("host", "content").agg(F.min(F.struct("path", "lines", "places")).alias("page"))
    different, _ = numbered(different.select("host", "content", "page.*"), "host", "path", "content")
    # The last pages of a host join the neighbourhood before them, so none stands alone in one.
    last = F.greatest(F.floor(F.col("n") / NEIGHBOURHOOD) - 1, F.lit(0))
    near = different.withColumn("near", F.least(F.floor(F.col("at") / NEIGHBOURHOOD), last))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        marks = zip(own_marks(group["lines"].to_pylist()), group["places"].to_pylist(), strict=True)
        own = pa.array([[page[i] for i in places] for page, places in marks], pa.list_(pa.bool_()))
        return pa.table({"host": group["host"], "content": group["content"], "own": own})

    return near.groupBy("host", "near").applyInArrow(compare, "host string, content binary, own array<boolean>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: blocks in page order, joined by one space.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    one row per input row with ``page_id``, ``url`` and ``text``, which is empty
    for null or empty html and for pages without text of their own.  White space
    within a block becomes one space.  Pages without a URL count as one host's.

    Every page is compared with its neighbours, and ``main_lines`` chooses its
    text by that.  A host's only page keeps all lines that may be main text, and
    pages that are equal in these are compared once.

    Pages are read twice: the comparison moves only digests of their lines, which
    takes less storage than keeping the lines between both steps.
    """

    def content(lines: list[tuple[int, int, str]], places: list[int]) -> tuple[str, bytes]:
        text = json.dumps([lines[i][1:] for i in places], ensure_ascii=False)
        return text, _digest(text, 16)

    def digests(url: str | None, html: str | None) -> dict | None:
        lines, places = seen_lines(html)
        if not places:
            return None
        host, path = _address(url)
        numbers = [int.from_bytes(_digest(text, 8), "big", signed=True) for _, _, text in lines]
        return {"host": host, "content": content(lines, places)[1], "path": path, "lines": numbers, "places": places}

    def texts(page_id: int, url: str | None, html: str | None) -> dict:
        text, digest = content(*seen_lines(html))
        return {"page_id": page_id, "url": url, "host": _address(url)[0], "content": digest, "text": text}

    def chosen(page_id: int, url: str | None, text: bytes, own: list[bool] | None) -> dict:
        return {"page_id": page_id, "url": url, "text": " ".join(main_lines(json.loads(unpacked(text)), own or []))}

    compared = map_rows(pages.select("url", "html"), digests, "host string, content binary, path string, lines array<long>, places array<int>")
    compared = saved(_difference(compared), "compared_pages")
    found = map_rows(pages.select("page_id", "url", "html"), texts, "page_id long, url string, host string, content binary, text string")
    found = packed(found, "text").join(compared, ["host", "content"], "left")
    return map_rows(found.select("page_id", "url", "text", "own"), chosen, "page_id long, url string, text string")
