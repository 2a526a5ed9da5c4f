"""Main text of web pages, without what a site repeats on its pages.

A first pass hashes the subtrees of every page, and Spark counts per host, and per section of it,
on how many different articles each occurs.  Subtrees on at least half of them are
template: a cookie note, a teaser, an author's box.  The second pass reads
each page again, deletes these subtrees along with everything that its mark-up
declares to be no content, and returns the text of the rest by blocks.

Nothing is deleted that holds the page's article, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.storage import stored

MIN_ARTICLES = 10
MIN_SHARE = 0.5

# Every alternative takes what it has begun to its end or to the end of the page, so a
# broken page is read once, not once per tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[^>=]++)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)\s*+(?:=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++)))?")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
CONTENT = {"article", "main"}
NO_CONTENT = set("aside button datalist dialog footer head header menu nav object select".split())
# An element is no content if its class, id or role has a name made up of these words ...
NO_CONTENT_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe subscription widget".split())
# ... and of these, which only say where or how it is shown.
LAYOUT_WORDS = set(
    "area bar block bottom box btn buttons col column container content footer group head header holder inner item items left "
    "links list main mobile outer panel post posts primary right row secondary section site slot thread top unit wrap wrapper".split())
ROLES = {"banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
# What an open element of the key's kind is closed by its next one, unless a list or table begins in between.
ENDS = {"body": "head", "li": "li", "td": "td", "th": "th", "tr": "tr", "dt": "dd", "dd": "dt"}
SCOPES = {"ul", "ol", "table", "dl"}


def attributes(source: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name."""
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(source)}


def _hidden(own: dict[str, str]) -> bool:
    return "hidden" in own or own.get("aria-hidden", "").lower() == "true" or bool(re.search(r"display\s*:\s*none", own.get("style", ""), re.I))


def _named_no_content(own: dict[str, str]) -> bool:
    """Whether a class, id or role says so: ``cookie-bar``, but not ``no-sidebar`` or ``main-content``."""
    for name in " ".join(own.get(k, "") for k in ("class", "id", "role")).lower().split():
        parts = set(re.split("[_-]+", name)) - {""}
        if name in ROLES or parts & NO_CONTENT_WORDS and parts <= NO_CONTENT_WORDS | LAYOUT_WORDS:
            return True
    return False


@dataclass
class Element:
    """An open or closed element; ``first`` and ``last`` are its range among the page's pieces."""

    tag: str
    first: int
    last: int = 0
    sure: bool = False      # no content by its tag, or hidden
    named: bool = False     # no content by its name, or a form
    shut: bool = False      # inside an element that is no content
    inside: bool = False    # in an article or main element, or one itself
    digest: object = None   # of a block: its mark-up and text, that of inner blocks as their digests
    sink: object = None     # the digest of the innermost block


def subtree_hash(text: str) -> int:
    """A signed 64-bit hash of a text."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _elements(html: str, hashed: bool) -> tuple[list[tuple[bool, str | None]], list[Element]]:
    """The pieces of a page, in order, and its block elements.

    A piece says whether it stands in an article and holds text, or None where a block begins or ends.
    """
    pieces: list[tuple[bool, str | None]] = []
    elements: list[Element] = []
    opened: list[Element] = []
    n_open: Counter[str] = Counter()
    end = 0

    def close() -> None:
        e = opened.pop()
        n_open[e.tag] -= 1
        e.last = len(pieces)
        if e.tag not in INLINE:
            pieces.append((bool(opened) and opened[-1].inside, None))
            if e.digest is not None:
                e.digest = e.digest.digest()
                if opened and opened[-1].sink:
                    opened[-1].sink.update(e.digest)
        if e.tag not in INLINE or e.sure or e.named:
            elements.append(e)

    def say(text: str) -> None:
        if text:
            pieces.append((bool(opened) and opened[-1].inside, text))
            if opened and opened[-1].sink and (bare := " ".join(text.split())):
                opened[-1].sink.update(bare.encode("utf-8", "replace"))

    for m in TOKEN.finditer(html):
        say(html[end:m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            while n_open[tag]:
                last = opened[-1].tag
                close()
                if last == tag:
                    break
            continue
        if tag in VOID:
            say(" ")
            continue
        ends = ENDS.get(tag, "p" if tag not in INLINE else "")
        if n_open[ends]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i].tag == ends:
                    while len(opened) > i:
                        close()
                    break
                if opened[i].tag in SCOPES:
                    break
        top = opened[-1] if opened else Element("", 0)
        own = attributes(m[4]) if m[4].strip() else {}
        e = Element(tag, 0, shut=top.shut or top.sure or top.named, inside=top.inside or tag in CONTENT, sink=top.sink)
        # A header within an article is the article's own heading.
        e.sure = tag in NO_CONTENT and not (tag == "header" and top.inside) or _hidden(own)
        e.named = tag == "form" or tag not in ("html", "body") and _named_no_content(own)
        if tag not in INLINE:
            pieces.append((e.inside, None))
            if hashed:
                e.digest = e.sink = blake2b(" ".join((tag, *m[4].split())).encode("utf-8", "replace"), digest_size=8)
        e.first = len(pieces)
        opened.append(e)
        n_open[tag] += 1
    say(html[end:])
    while opened:
        close()
    return pieces, sorted(elements, key=lambda e: e.first)


def read_page(html: str, template: frozenset[int] | None) -> tuple[list[str], list[int], int]:
    """Text blocks of a page, hashes of its block elements with text, and a hash of these blocks.

    Elements whose hash is in ``template`` are deleted.  Without a template (None) all are
    hashed; with an empty one none is.

    What the mark-up declares to be no content is deleted, but never the element that holds the article:
    the first ``article`` or ``main`` with text, best one outside of anything so declared, or else the
    first ``h1``.  If nothing were left, names and forms count for nothing.
    """
    pieces, elements = _elements(html, template != frozenset())
    texts = [0, *accumulate(bool(text and text.strip()) for _, text in pieces)]
    elements = [e for e in elements if texts[e.last] > texts[e.first]]

    marks = [e for e in elements if e.tag in CONTENT]
    heads = [e for e in elements if e.tag == "h1"]
    free = lambda found: [e for e in found if not (e.shut or e.sure or e.named)]
    mark = next(iter(free(marks) or free(heads) or marks or heads), None)
    holds = lambda e: mark is not None and e.first <= mark.first and mark.last <= e.last

    def rest(deleted: list[Element]) -> list[bool]:
        """Which pieces stay."""
        stays, upto = [True] * len(pieces), 0
        for e in deleted:
            upto = max(upto, e.first)
            if e.last > upto:
                stays[upto:e.last] = [False] * (e.last - upto)
                upto = e.last
        return stays

    stays = rest([e for e in elements if (e.sure or e.named) and not holds(e)])
    if not any(s and t and t.strip() for s, (_, t) in zip(stays, pieces)):
        stays = rest([e for e in elements if e.sure and not holds(e)])
    hashes = []
    if template != frozenset():
        number = lambda e: int.from_bytes(e.digest, "little", signed=True)
        left = [0, *accumulate(bool(s and t and t.strip()) for s, (_, t) in zip(stays, pieces))]
        known = [(e, number(e)) for e in elements if e.digest is not None and left[e.last] > left[e.first]]
        if template is None:
            hashes = [h for _, h in known]
        elif again := [e for e, h in known if h in template]:
            stays = [a and b for a, b in zip(stays, rest(again))]

    if any(s and inside and t and t.strip() for s, (inside, t) in zip(stays, pieces)):
        stays = [s and p[0] for s, p in zip(stays, pieces)]
    blocks, block = [], []
    for s, (_, text) in [*zip(stays, pieces), (True, (False, None))]:
        if text is not None:
            if s:
                block.append(text)
        elif block:
            if line := " ".join(unescape("".join(block)).split()):
                blocks.append(line)
            block = []
    return blocks, hashes, subtree_hash("\n".join(blocks))


def _host(url: Column) -> Column:
    """The lower-case host of a URL with or without scheme; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _section(url: Column) -> Column:
    """The first folder of a URL's path; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"//[^/?#]*/([^/?#]+)/", 1), F.lit(""))


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                   min_articles: int = MIN_ARTICLES, min_share: float = MIN_SHARE) -> DataFrame:
    """Hashes of the subtrees that belong to the template of a host or of one of its sections.

    Returns ``host``, ``section`` (null for the whole host) and ``hashes``.  Copies of one article
    count once, so a text published many times over isn't taken for a template.  There are
    few hashes whatever the number of pages: each takes ``min_share`` of the articles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: set[tuple] = set()
            for host, section, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                _, hashes, article = read_page(html or "", None)
                rows.update((host, part, h, article) for h in (None, *hashes) for part in (None, section))
            if rows:
                kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["host", "section", "hash", "article"])

    url = F.col(url_col)
    seen = pages.select(_host(url).alias("host"), _section(url).alias("section"), F.col(html_col).alias("html")).mapInArrow(
        run, "host string, section string, hash bigint, article bigint").distinct()
    counts = seen.groupBy("host", "section", "hash").count().filter(F.isnull("hash") | (F.col("count") >= min_articles))
    counts = stored(counts, "subtrees")
    whole = counts.filter(F.isnull("hash")).select(F.col("host").alias("h"), F.col("section").alias("s"), F.col("count").alias("articles"))
    same = (F.col("host") == F.col("h")) & F.col("section").eqNullSafe(F.col("s"))
    return (
        counts.filter(F.isnotnull("hash")).join(whole, same).filter(F.col("count") >= min_share * F.col("articles"))
        .groupBy("host", "section").agg(F.collect_list("hash").alias("hashes"))
    )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_articles: int = MIN_ARTICLES, min_share: float = MIN_SHARE) -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``.

    White space within a block becomes one space, blocks are joined by newlines, and
    nothing is cut off.  If a page has an ``article`` or ``main`` element with text, the
    rest of it is ignored.  Null or empty pages give an empty text; pages without
    a host share one template.  Other columns are ignored.
    """
    kinds = dict(pages.dtypes)
    templates = stored(site_templates(pages, url_col, html_col, min_articles, min_share), "templates")
    whole = templates.filter(F.isnull("section")).select("host", F.col("hashes").alias("of_host"))
    parts = templates.filter(F.isnotnull("section")).select("host", "section", F.col("hashes").alias("of_section"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(read_page(html or "", frozenset([*(a or ()), *(b or ())]))[0])
                     for html, a, b in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), F.col(html_col).alias("html"),
                        _host(url).alias("host"), _section(url).alias("section"))
    return rows.join(whole, "host", "left").join(parts, ["host", "section"], "left").select(
        "id", "url", "html", "of_host", "of_section").mapInArrow(run, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page under ``root``."""
    texts = extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
