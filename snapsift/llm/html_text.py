"""Main text of web pages: what a site repeats on page after page is its template, not text.

Pages are parsed into a tree of block elements, and every box (a division, list, table and
the like) is hashed with all it holds, inside articles too.  Spark counts on how many
different pages of a host each hash occurs; boxes that recur on a good share of them are
deleted, and the text of what remains is returned.  Elements whose tag or class says that
they are menus, forms, comments and the like are deleted as well, so pages of sites with few
pages come out clean too.  Single paragraphs, headings and list items are never taken for
template: sites do publish the same passage twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.plans.session import saved

#: A box belongs to the template of a host if so many different pages have it ...
MANY_PAGES = 3
#: ... and they are at least this share of the host's different pages, or this many.
SHARE, ENOUGH = 0.1, 1000
#: Template hashes that are sent to every executor at most (8 bytes each); more are joined by page.
BROADCAST = 2_000_000

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold others and may recur as a whole.
BOXES = frozenset("address aside center details dialog div dl fieldset figure footer form header hgroup menu nav ol search section table ul".split())
#: Elements that never hold text of the article.
BOILERPLATE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script search select style svg template textarea title".split()
)
#: Words that say the same in an element's class, id or role.
NAMED = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that may stand beside them: a "site-footer" is a footer, a page with "no-sidebar" isn't a sidebar.
BESIDE = frozenset(
    "area articles bar block bottom box button buttons container content count counter form global icon icons item items left link links list "
    "main menu module page panel post posts right section site slot text title top unit wrap wrapper x".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an element ends when it begins without their end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTENT = ("article", "main")

_NAME = re.compile(r"[a-z]+")


def _named(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names a menu, an advert, comments or the like, with all of its words."""
    for name, value in attrs:
        for token in (value or "").lower().split() if name in ("class", "id", "role") else ():
            words = set(_NAME.findall(token))
            if not words.isdisjoint(NAMED) and words <= NAMED | BESIDE:
                return True
    return False


class _Element:
    __slots__ = ("tag", "parent", "dropped", "named", "content", "parts", "hash")

    def __init__(self, tag: str, parent: _Element | None, named: bool) -> None:
        self.tag, self.parent, self.named, self.parts, self.hash = tag, parent, named, [tag], 0
        self.content = tag in CONTENT or bool(parent and parent.content)
        # A header inside an article holds its headline.
        self.dropped = tag in BOILERPLATE or (tag == "header" and not self.content)


class Page(HTMLParser):
    """The blocks of text of a page, each with the element that holds it."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.root = _Element("", None, False)
        self.elements: list[_Element] = []
        self.blocks: list[tuple[_Element, str]] = []
        self.text: list[str] = []
        #: Open tags from a dropped element on that stands inside a line of text.
        self.muted: list[str] = []
        self.feed(html or "")
        self.close()
        while self.top is not self.root:
            self._leave()
        self._end_block()
        #: Elements around an article, which no name or count can make template.
        self.around = set()
        for element in self.elements:
            if element.tag in CONTENT:
                while element.parent and id(element.parent) not in self.around:
                    element = element.parent
                    self.around.add(id(element))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.muted and tag in BLOCKS and (tag == "body" or self.muted[0] == "head"):
            self.muted = []
        if tag in VOID:
            self.text.append(" ")
        elif self.muted:
            self.muted.append(tag)
        elif tag in BLOCKS:
            while self.top.tag == "p" or self.top.tag in ENDS.get(tag, ()):
                self._leave()
            self._end_block()
            self.top = _Element(tag, self.top, tag not in ("html", "body", *CONTENT) and _named(attrs))
        elif tag in BOILERPLATE or _named(attrs):
            self.muted = [tag]

    def handle_endtag(self, tag: str) -> None:
        if tag in self.muted:
            while self.muted.pop() != tag:
                pass
            return
        element = self.top
        while element is not self.root and element.tag != tag:
            element = element.parent
        if element is not self.root:
            self.muted = []  # never closed
            while self.top is not element:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.text.append(data)

    def _end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        if block:
            self.blocks.append((self.top, block))
            self.top.parts.append(block)

    def _leave(self) -> None:
        self._end_block()
        element = self.top
        element.hash = xxhash.xxh64_intdigest("\0".join(element.parts).encode("utf-8", "surrogatepass")) - (1 << 63)
        self.top = element.parent
        self.top.parts.append(str(element.hash))
        self.elements.append(element)

    def template_hashes(self) -> list[int]:
        """Hashes of the boxes that may belong to a template: all but those around an article."""
        return sorted({e.hash for e in self.elements if e.tag in BOXES and id(e) not in self.around})

    def main_text(self, template: set[int]) -> str:
        """The blocks in page order without dropped elements and those of the template.

        If that leaves nothing, the page repeats a whole article, which is its text all the same.
        """
        kept = [(e, text) for e, text in self.blocks if not self._within(e, lambda x: x.dropped or (x.named and id(x) not in self.around))]
        own = [text for e, text in kept if not self._within(e, lambda x: x.hash in template)]
        return "\n\n".join(own or [text for e, text in kept if e.content])

    def _within(self, element: _Element | None, such: Callable[[_Element], bool]) -> bool:
        while element:
            if such(element):
                return True
            element = element.parent
        return False


def host(url: Column) -> Column:
    """The lower-case host of an address, empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def subtree_hashes(html: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: Page(page).template_hashes())

    return of(html)


def templates(pages: DataFrame, many: int = MANY_PAGES, share: float = SHARE) -> DataFrame:
    """``host`` and ``hash`` of boxes that at least ``many`` different pages of a host have, and ``share`` of them all or ENOUGH.

    Copies of a page count once, so a page that is served under many addresses isn't a template.
    """
    site, page = host(F.col("url")).alias("host"), F.xxhash64("html").alias("page")
    found = pages.select(site, page, F.explode(subtree_hashes(F.col("html"))).alias("hash")).distinct()
    found = found.groupBy("host", "hash").count().where(F.col("count") >= many)
    # Only on hosts with many pages does the share ask for more than the count.
    large = pages.select(site, page).distinct().groupBy("host").agg(F.least(F.count("*") * share, F.lit(ENOUGH)).alias("least")).where(F.col("least") > many)
    return found.join(large, "host", "left").where(F.col("least").isNull() | (F.col("count") >= F.col("least"))).select("host", "hash")


def extract_text(pages: DataFrame, many: int = MANY_PAGES, broadcast: int = BROADCAST) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line; white space within one becomes a single space.  A page
    without main text, or with null html, has an empty text.  Pages without a host form a site.
    """
    pages = pages.select("page_id", "url", "html")
    known = saved(templates(pages, many).select(F.xxhash64("host", "hash").alias("key")), "templates")
    site = host(F.col("url"))
    if known.count() <= broadcast:
        keys = pages.sparkSession.sparkContext.broadcast(np.sort(known.toPandas()["key"].to_numpy(np.int64)))
        return pages.select("page_id", "url", _text_with_all(F.col("html"), site, keys).alias("text"))
    # Each page gets the template hashes that it has.  Pages are told apart by host and content.
    page = F.xxhash64(site, "html").alias("page")
    found = pages.select(page, site.alias("host"), F.explode(subtree_hashes(F.col("html"))).alias("hash")).distinct()
    own = found.withColumn("key", F.xxhash64("host", "hash")).join(known, "key", "left_semi")
    own = own.groupBy("page").agg(F.collect_list("hash").alias("template"))
    return pages.withColumn("page", page).join(own, "page", "left").select("page_id", "url", _text_with_own(F.col("html"), F.col("template")).alias("text"))


def _text_with_own(html: Column, template: Column) -> Column:
    """The main text of pages that come with the template hashes they have."""

    @F.pandas_udf("string")
    def of(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([Page(h).main_text(set(() if t is None else t)) for h, t in zip(pages, templates)], dtype=object)

    return of(html, template)


def _text_with_all(html: Column, site: Column, keys: Broadcast) -> Column:
    """The main text of pages, given the sorted hashes of host and subtree of all templates."""

    @F.pandas_udf("string")
    def of(pages: pd.Series, sites: pd.Series) -> pd.Series:
        known = keys.value

        def text(page: Page, name: str) -> str:
            hashes = page.template_hashes()
            wanted = np.array([_spark_hash(name, h) for h in hashes], np.int64)
            hit = known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted if len(known) else wanted != wanted
            return page.main_text({h for h, is_template in zip(hashes, hit) if is_template})

        return pd.Series([text(Page(h), s) for h, s in zip(pages, sites)], dtype=object)

    return of(html, site)


def _spark_hash(name: str, value: int) -> int:
    """What Spark's xxhash64 gives for a string and a long."""
    seed = xxhash.xxh64_intdigest(name.encode("utf-8"), 42)
    return int(np.uint64(xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), seed)).view(np.int64))
