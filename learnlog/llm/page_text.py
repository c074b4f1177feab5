"""Main text of web pages by wrappers inferred per host.

A wrapper is what the pages of a host have in common: places, given by the
elements around them, that some pages can lack and others repeat. A place whose
text differs anywhere is a slot; one that holds the same text on several
different pages is fixed. Every task first combines the pages it holds, and the
places are then brought together by an aggregate over host and place, so that no
host is gathered in one task. Copies of a page count as one page.

The main text is then what the page's article elements hold, or its whole body
if it has none, without elements whose names say that they are something else
(menus, footers, adverts, comments). Of several articles, those with nothing but
fixed texts are the site's and not the page's; without articles, fixed texts go
one by one.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.tables import stored
from learnlog.llm.url_filter import host_and_path
from learnlog.llm.words import text_chunks

# A tag ends at the next "<" even if it was never closed, so that no place of a page is read over and over.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^<>]*/>|.*?(?:</svg\s*>|\Z))"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|title|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<more>(?:"[^"]*"|'[^']*'|[^'"<>]++)*+)>|<[!?][^<>]*>|(?P<text>[^<]+|<)""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that start and end a block of text; all others are part of one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# What an opening element of the same group ends.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NEVER_MAIN = frozenset("nav header footer aside form head menu dialog button select".split())
# Words in class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Of these, words for texts by or about others, which can be longer than the page's own.
OTHERS = frozenset(
    "ad ads advert advertisement adverts comment comments consent cookie cookies disqus newsletter promo promotion related replies reply "
    "sponsor sponsored".split())
# With one of these, a name such as has-sidebar tells an element's state and not what it is.
STATES = frozenset("has no with without open closed enabled disabled".split())
# A text that this many different pages of a host share word for word belongs to the wrapper.
FIXED_PAGES = 3
# Places on a smaller share of a host's pages have a class or id of their own and are no part of the wrapper.
COMMON = 0.1
# Elements inside more others than this count as part of the innermost of these.
DEEPEST = 100
# Places a task combines before it passes them on.
MOST_PLACES = 200_000


@dataclass(eq=False, slots=True)
class Element:
    """One element of a page; ``marks`` are its class, id and role."""

    name: str
    marks: str

    @property
    def key(self) -> str:
        """What the element has in common with its like on other pages: digits are wildcards."""
        return f"{self.name}.{re.sub('[0-9]+', '*', self.marks)}" if self.marks else self.name


Block = tuple[tuple[Element, ...], str]


@lru_cache(10_000)
def side_words(marks: str) -> frozenset[str]:
    """The side words by which class, id and role say what an element is."""
    names = [re.split(r"[^a-z]+", name) for name in marks.lower().split()]
    return SIDE_WORDS.intersection(word for name in names if STATES.isdisjoint(name) for word in name)


def is_side(name: str, marks: str) -> bool:
    return name in NEVER_MAIN or bool(side_words(marks))


def text_blocks(html: str) -> Iterator[Block]:
    """Each block of text in page order with the open elements around it.

    Unclosed elements end with the element around them.
    """
    path: list[Element] = []
    held: list[str] = []

    def flush() -> Iterator[Block]:
        text = " ".join(references.unescape("".join(held)).split())
        held.clear()
        if text:
            yield tuple(path), text

    for token in TOKEN.finditer(html):
        if token["text"]:
            held.append(token["text"])
        elif token["name"]:
            name = token["name"].lower()
            marks = " ".join(filter(None, (x for m in NAMED.findall(token["more"]) for x in m))) if "=" in token["more"] else ""
            if name == "br":
                held.append(" ")
            elif name in BLOCKS or name in NEVER_MAIN or (marks and not token["end"] and is_side(name, marks)):
                yield from flush()
                if token["end"]:
                    at = next((i for i in range(len(path) - 1, -1, -1) if path[i].name == name), None)
                    if at is not None:
                        del path[at:]
                elif name != "hr":
                    if path and (path[-1].name == "p" or path[-1].name in ENDED.get(name, ())):
                        path.pop()
                    if len(path) < DEEPEST:
                        path.append(Element(name, marks))
            elif token["end"] and any(e.name == name for e in path):
                yield from flush()
                del path[max(i for i, e in enumerate(path) if e.name == name):]
    yield from flush()


def number(text: str) -> int:
    """A 64-bit number that stands for a text, the same in every task."""
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(100_000)
def place_inside(place: int, key: str, run: int) -> int:
    return number(f"{place} {run} {key}")


def placed(blocks: list[Block]) -> Iterator[tuple[int, int]]:
    """The place and a checksum of each block's text.

    The same element several times in a row is one repeated element; after
    another element, it is a new one.
    """
    places: dict[Element | None, int] = {None: 0}
    last: dict[Element | None, str] = {}
    runs: Counter[tuple[Element | None, str]] = Counter()
    for path, text in blocks:
        above = None
        for e in path:
            if e not in places:
                if last.get(above) != e.key:
                    last[above] = e.key
                    runs[above, e.key] += 1
                places[e] = place_inside(places[above], e.key, runs[above, e.key])
            above = e
        yield places[above], crc32(text.encode(errors="replace"))


def in_article(path: tuple[Element, ...]) -> bool:
    return any(e.name in ("article", "main") for e in path)


def article_around(path: tuple[Element, ...]) -> Element:
    """The innermost article or main element."""
    return next(e for e in reversed(path) if e.name in ("article", "main"))


def own_blocks(blocks: list[Block]) -> tuple[list[Block], bool]:
    """The blocks outside side elements, and whether an article or main element among them is the whole content.

    A form, or an element that only its class, id or role calls a side element,
    is none if it holds the page's main element, its longest article or, on
    pages without these, most of the text.
    """
    blocks = [(path, text) for path, text in blocks if not any(e.name in NEVER_MAIN and e.name != "form" for e in path)]
    sides = {e for path, _ in blocks for e in path if e.name not in ("html", "body") and is_side(e.name, e.marks)}
    clean = [(path, text) for path, text in blocks if sides.isdisjoint(path)]
    if not sides:
        return clean, any(in_article(path) for path, _ in clean)
    sizes: Counter[Element] = Counter()
    around: dict[Element, tuple[Element, ...]] = {}
    for path, text in blocks:
        for i, e in enumerate(path):
            sizes[e] += len(text)
            if e.name in ("article", "main"):
                around[e] = path[:i + 1]
    rest = sum(len(text) for _, text in clean)
    others = {e for e in sides if not OTHERS.isdisjoint(side_words(e.marks))}
    if around:
        best = max(around, key=lambda e: (e.name == "main", others.isdisjoint(around[e]), sizes[e]))
        wide = sides.intersection(around[best])
        longer = best.name == "main" or sizes[best] > rest
        if wide and not longer and not others.isdisjoint(wide):
            wide = set()
    else:
        wide, longer = {e for e in sides - others if 2 * sizes[e] > sum(len(text) for _, text in blocks)}, True
    sides -= wide
    kept = [(path, text) for path, text in blocks if sides.isdisjoint(path)]
    # An article that is shorter than the text around its side element can be a teaser, so both stay.
    return kept, any(in_article(path) for path, _ in kept) and (longer or any(in_article(path) for path, _ in clean))


def main_text(blocks: list[Block], fixed: dict[int, int]) -> str:
    """The page's blocks that are its own text, one to a line; ``fixed`` has the wrapper's texts by place."""
    kept, articles = own_blocks(blocks)
    if articles:
        kept = [(path, text) for path, text in kept if in_article(path)]
    if fixed:
        shared = {path[-1] if path else None for (path, _), (place, text) in zip(blocks, placed(blocks), strict=True) if fixed.get(place) == text}
        own = [(path, text) for path, text in kept if (path[-1] if path else None) not in shared]
        if articles:
            chosen = {article_around(path) for path, _ in own}
            own = [(path, text) for path, text in kept if article_around(path) in chosen] or kept
        kept = own
    return "\n".join(text for _, text in kept)


def fixed_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, fixed)``: for hosts that have any, the checksums of fixed texts by place."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By host and place: lowest and highest checksum, pages, and some different ones of them. No place stands for all of the host.
        found: dict[tuple[str, int | None], tuple[int, int, int, set[int]]] = {}

        def combined() -> pa.RecordBatch:
            # A place with different texts is a slot whatever its pages are.
            rows = [(host, place, low, high, 0 if i else n, page) for (host, place), (low, high, n, seen) in found.items()
                    for i, page in enumerate(seen if low == high else [None])]
            found.clear()
            columns = zip(*rows, strict=True) if rows else [()] * 6
            kinds = [pa.string(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["host", "place", "low", "high", "n", "page"])

        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks = list(text_blocks(html or ""))
                page = number("\n".join(text for _, text in blocks))
                here: dict[int | None, set[int]] = {None: {0}}
                for place, text in placed(blocks):
                    here.setdefault(place, set()).add(text)
                for place, texts in here.items():
                    low, high, n, seen = found.get((host, place), (min(texts), max(texts), 0, set()))
                    if len(seen) < FIXED_PAGES:
                        seen.add(page)
                    found[host, place] = min(low, *texts), max(high, *texts), n + 1, seen
                if len(found) > MOST_PLACES:
                    yield combined()
        yield combined()

    host, _ = host_and_path(F.col(url_col))
    places = pages.select(host.alias("host"), F.col(html_col).cast("string")).mapInArrow(
        per_task, "host string, place long, low long, high long, n long, page long")
    places = stored(places.groupBy("host", "place").agg(F.min("low").alias("text"), F.max("high").alias("high"), F.sum("n").alias("n"),
                                                        F.count_distinct("page").alias("pages")), "places")
    hosts = places.where("place IS NULL").select("host", F.col("n").alias("all_pages"))
    fixed = places.where(F.col("place").isNotNull() & (F.col("text") == F.col("high")) & (F.col("pages") >= FIXED_PAGES))
    fixed = fixed.join(hosts, "host").where(F.col("n") >= COMMON * F.col("all_pages"))
    return fixed.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "text"))).alias("fixed"))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page, url, text`` for every row; the text is empty if the page has none or is null.

    Pages without a URL share the wrapper of the empty host.
    """
    wrappers = stored(fixed_texts(pages, url_col, html_col), "wrappers")
    host, _ = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))
    rows = rows.join(wrappers, "host", "left").select("page", "url", "html", "fixed")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, last, _, _ in text_chunks(whole.column(2)):
                batch = whole.slice(first, last - first)
                texts = [main_text(list(text_blocks(html or "")), dict(fixed or ()))
                         for html, fixed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page", "url", "text"])

    return rows.mapInArrow(extract, f"page {rows.schema['page'].dataType.simpleString()}, url string, text string")
