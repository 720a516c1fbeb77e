"""The main text of web pages, told from their sites' templates by equivalence classes of tokens.

Tokens of a page are its sections (an element with its place in the page and
its class) and its blocks of text. Tokens of one host that occur equally often
on each of its pages share an occurrence vector and form an equivalence class.
The class that is on every page once is the template's frame. Classes that are
on many pages, with several tokens at a time, are parts that the template puts
on some pages only, such as notices. Text of a class that has a section too is
the template's; all other text fills its slots and belongs to the page.

Adverts or comments differ from page to page, so no class shows them. They are
known by their element's name, unless the host keeps its main text there.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.textbytes import text_slices
from cardwatch.session import ensure_checkpoint_dir

#: A text block belongs to the template if it is on so many different pages, and on this share of its host's pages.
LEAST_PAGES, LEAST_SHARE = 5, 0.1
#: Hosts whose templates are sent to every task at most; those of more are joined by a shuffle.
BROADCAST_HOSTS = 50_000

#: Elements that only group content, and so make up the sections of a page.
SECTIONS = frozenset("article aside body details div dl fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements that end a block of text. Others are inline.
BLOCKS = SECTIONS | frozenset("address blockquote br caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li option p pre summary tbody td tfoot th thead title tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("aside button canvas datalist dialog footer head header iframe menu nav object select textarea title".split())
#: Whole names in an element's class, id or role that hint at the same.
NOT_TEXT_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner banners breadcrumb breadcrumbs byline comment comments consent contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promoted promotion "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget widgets "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-menu page-footer page-header "
    "related-articles related-posts share-buttons site-footer site-header site-nav social-share".split()
)
#: Elements that mark the main text, and those that no name hides.
MAIN = frozenset(("article", "main"))
NEVER_NAMED = MAIN | VOID | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Names that mean the article's own heading inside an article.
HEADING_NAMES = frozenset("banner header masthead page-header".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.S | re.I,
)
NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Page:
    """The text blocks of a page outside boilerplate elements, each with the sections it lies in.

    ``sections`` counts how often each section occurs; a section is a hash of
    the path to it. ``blocks`` holds (text, path) in page order. ``claims`` has
    the sections whose names hint at boilerplate, and how much of the page's
    ``chars`` speaks against it.
    """

    def __init__(self, html: str):
        self.sections: dict[int, int] = {}
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        self.claims: dict[int, int] = {}
        self._main: set[int] = set()
        self._open: list[tuple[str, tuple[int, ...], bool]] = [("", (), False)]
        self._text: list[str] = []
        at = 0
        for found in MARKUP.finditer(html):
            self._text.append(html[at : found.start()])
            at = found.end()
            if tag := found["tag"]:
                self._tag(tag.lower(), bool(found["end"]), found["attributes"])
        self._text.append(html[at:])
        self._end_block()
        self.chars = sum(len(text) for text, _ in self.blocks)
        if self.claims:
            self._weigh()

    def _weigh(self) -> None:
        """A named section claims the text it holds, or the whole page if it holds all text marked as main.

        Beside text marked as main it claims nothing.
        """
        marked = 0
        held, marked_held, inside = dict.fromkeys(self.claims, 0), dict.fromkeys(self.claims, 0), set()
        for text, path in self.blocks:
            first = next((i for i, section in enumerate(path) if section in self._main), len(path))
            marked += first < len(path)
            for i, section in enumerate(path):
                if section in held:
                    held[section] += len(text)
                    marked_held[section] += first < len(path)
                    if i > first:
                        inside.add(section)
        for section in held:
            if section in inside or not marked:
                self.claims[section] = held[section]
            elif marked_held[section] == marked:
                self.claims[section] = self.chars

    def text(self, shown: set[int], hidden: set[int], fixed: set[int]) -> str:
        """The page's text without ``fixed`` tokens and named sections; its own claims decide on sections in neither set."""
        hidden = {x for x, claim in self.claims.items() if x in hidden or x not in shown and 2 * claim <= self.chars}
        return " ".join(text for text, path in self.blocks if hidden.isdisjoint(path) and not (fixed and _text_token(text, path) in fixed))

    def _end_block(self) -> None:
        _, path, hidden = self._open[-1]
        text = "" if hidden else " ".join(references.unescape("".join(self._text)).split())
        self._text = []
        if text:
            self.blocks.append((text, path))

    def _tag(self, tag: str, end: bool, attributes: str) -> None:
        given = [] if end else [value.strip("\"'").lower() for value in NAMING.findall(attributes)]
        in_main = any(name in MAIN for name, _, _ in self._open)
        hidden = not end and tag in NOT_TEXT and not (tag == "header" and in_main)  # an article's header is its own heading
        hints = NOT_TEXT_NAMES.intersection(" ".join(given).split()) - (HEADING_NAMES if in_main else frozenset())
        named = not (end or hidden or tag in NEVER_NAMED) and (tag == "form" or bool(hints))
        if tag not in BLOCKS and not named and tag not in NOT_TEXT and not (end and tag == self._open[-1][0]):
            return
        self._end_block()
        names_open = [name for name, _, _ in self._open]
        if end:
            if tag in names_open:
                del self._open[len(names_open) - 1 - names_open[::-1].index(tag) :]
            return
        if tag == "body":
            del self._open[1:]
        if tag in BLOCKS and "p" in names_open and not set(names_open[names_open.index("p") :]) & SECTIONS:
            del self._open[names_open.index("p") :]
        _, path, within = self._open[-1]
        if (tag in SECTIONS or named) and not (hidden or within):
            name = " ".join(sorted({tag, *re.split(r"[^a-z]+", " ".join(given))} - {""})) + " ?" * named
            path = (*path, xxhash.xxh64_intdigest(name, path[-1] if path else 0) >> 1)
            self.sections[path[-1]] = self.sections.get(path[-1], 0) + 1
            if named:
                self.claims[path[-1]] = 0
            elif tag in MAIN:
                self._main.add(path[-1])
        if tag not in VOID:
            self._open.append((tag, path, hidden or within))


def _text_token(text: str, path: tuple[int, ...]) -> int:
    return xxhash.xxh64_intdigest(text, path[-1] if path else 1) >> 1


def host_of(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1), F.lit("")))


def _tokens(pages: DataFrame) -> DataFrame:
    """Per different page of a host and token: how often it occurs, and what it claims if it is a named section."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
                parsed = Page(html or "")
                texts: dict[int, int] = {}
                for text, path in parsed.blocks:
                    texts[token] = texts.get(token := _text_token(text, path), 0) + 1
                rows += [(host, page, token, True, n, parsed.claims.get(token), parsed.chars) for token, n in parsed.sections.items()]
                rows += [(host, page, token, False, n, None, 0) for token, n in texts.items()]
            names = ["host", "page", "token", "section", "times", "claim", "page_chars"]
            types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)

    fields = "host string, page long, token long, section boolean, times long, claim long, page_chars long"
    return pages.select("host", "page", "html").mapInArrow(scan, fields).dropDuplicates(["host", "page", "token"])


def templates(pages: DataFrame) -> DataFrame:
    """``host``, ``fixed`` (the template's text tokens), and ``shown`` and ``hidden`` (named sections that hold main text or do not).

    ``pages`` has ``host``, ``page`` (a hash of the page, so copies count once)
    and ``html``. Classes are found from sums over pages; no task needs all
    pages of a host. The lists are bounded: each of their tokens is on a tenth
    of the host's pages or more.
    """
    tokens = _tokens(pages)
    sizes = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    # Equal sets of (page, times) have equal sums of hashes: the fingerprint of the occurrence vector.
    vectors = tokens.groupBy("host", "token", "section").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("support"), F.sum("claim").alias("claim"), F.sum("page_chars").alias("page_chars")
    ).join(sizes, "host").checkpoint()
    common = vectors.where(F.col("support") >= LEAST_SHARE * F.col("pages"))
    holds_main = 2 * F.col("claim") > F.col("page_chars")
    named = common.where("claim is not null").groupBy("host").agg(
        F.collect_list(F.when(holds_main, F.col("token"))).alias("shown"), F.collect_list(F.when(~holds_main, F.col("token"))).alias("hidden")
    )
    repeated = common.where(F.col("support") >= LEAST_PAGES)
    classes = repeated.groupBy("host", "vector").agg(F.count("*").alias("members"), F.max("section").alias("has_section"))
    fixed = (
        repeated.join(classes, ["host", "vector"])
        .where("not section and members > 1 and has_section")
        .groupBy("host")
        .agg(F.collect_list("token").alias("fixed"))
    )
    return sizes.select("host").join(named, "host", "left").join(fixed, "host", "left")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text``, the page's article, for every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out; character references are decoded; white space within
    a block of text becomes one space, and blocks are joined by one. A page
    without article text (or null) has an empty text. Pages without a host in
    their URL share one template. Nothing else is left out.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    given = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host_of(url).alias("host"), F.xxhash64(html).alias("page"))
    known = templates(given).checkpoint()
    if known.count() <= BROADCAST_HOSTS:
        known = F.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for page, *known_tokens in zip(*(batch.column(c).to_pylist() for c in ("html", "shown", "hidden", "fixed"))):
                texts.append(Page(page or "").text(*(set(tokens or ()) for tokens in known_tokens)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], names=["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    joined = given.join(known, "host").select("key", "url", "html", "shown", "hidden", "fixed")
    return joined.mapInArrow(scan, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})
