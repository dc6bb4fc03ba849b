"""Extract the main text of web pages, with the help of other pages of the same host.

Every page is read into blocks of text and the containers that hold them. A container scores
by the share of the page's running text in it; the innermost one with most of that text is the page's own
choice. Pages of a host are mostly made from few templates, so each page votes for the path of its choice (tags
and classes from the body down, with numbers generalised). Then every page is read again, and
the path with most votes that it has gives its text. A page whose own
choice misleads, such as one with more comments than article, is set right by the others.

Parts that never belong to an article (menus, scripts, adverts, comments and the like) are left out by tag, role and class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.storage import packed, read_corpus, ship_package, stored

#: Paths with at least this share of their host's votes are kept, so a host has 50 of them at most.
LEAST_VOTES = 0.02
#: A page's choice holds at least this share of its running text.
MOST = 0.8
#: Up to so many rows of paths (a few hundred bytes each) are broadcast; more are joined by shuffle.
BROADCAST_PATHS = 100_000
#: Characters of text that a task hands on at once.
CHARS_AT_ONCE = 4_000_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text; all others stand inside one.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks that hold text, but are no containers to choose from.
TEXT_ONLY = HEADINGS | {"p", "li", "dd", "dt", "pre", "summary", "legend", "figcaption", "tr", "hr", "address"}
#: What an open element of the key's kind is ended by: the start of one of these.
ENDED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
ENDS = set.union(*ENDED_BY.values())
#: Steps of a path that tell containers apart.
STEPS = 8

NEVER = set("""head script style noscript template nav aside form footer dialog menu iframe object svg canvas audio video button select
textarea datalist""".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Words in a class or id that mark parts around an article.
AROUND = set("""ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu
breadcrumb breadcrumbs footer sidebar cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login
comment comments reply replies respond disqus share sharing social related recommended recommendations widget pagination pager
search toolbar masthead alert""".split())
#: Words that make such a class speak of the page's layout instead.
LAYOUT = set("has with without no".split())
#: Elements that are never around an article, and how many of their names belong to a path.
NAMES_OF = {"html": 0, "body": 0, "article": 1, "main": 1}
#: Words in a step of a path that mark the article as a whole.
ARTICLE = set("article main entry post story content".split())


@dataclass
class Element:
    """An element of the page and its blocks of text, from ``first`` up to ``last``.

    ``own`` counts the characters of running text in it, ``other`` those of blocks that are mostly links.
    """

    tag: str
    path: str
    parent: Element | None
    skipped: bool
    inside: bool = False
    first: int = 0
    last: int = 0
    own: int = 0
    other: int = 0


class Page(HTMLParser):
    """The blocks of text of a page that may belong to its article, and the containers that hold them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.containers: list[Element] = []
        self._parts: list[str] = []
        self._links = 0
        self._in_link = False
        self._open = [Element("body", "", None, False)]
        self.feed(html)
        self.close()
        self._end_block()
        self._leave(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag == "a":
            self._in_link = True
        if tag in BLOCKS:
            self._end_block()
        if tag in VOID:
            return
        for i in range(len(self._open) - 1, 0, -1) if tag in ENDS else ():
            kind = self._open[i].tag
            if tag in ENDED_BY.get(kind, ()):
                self._leave(i)
                break
            if kind in BLOCKS and kind not in ENDED_BY:
                break
        parent = self._open[-1]
        about = dict(attrs)
        names = f"{about.get('class') or ''} {about.get('id') or ''}".split()
        inside = parent.inside or parent.tag in ("article", "main")
        element = Element(tag, "", parent, parent.skipped or self._is_around(tag, about, names, inside), inside)
        if tag in BLOCKS:
            # Numbers in names are those of single pages, and so are most names of the outermost elements.
            names = names[:NAMES_OF.get(tag, len(names))]
            step = ".".join([tag, *(re.sub("[0-9]+", "#", name.lower()) for name in names)])
            element.path = "/".join([*parent.path.split("/")[1 - STEPS:], step])
            element.first = len(self.blocks)
        else:
            element.path = parent.path
        self._open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside of SVG a slash at the end of a start tag means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in BLOCKS:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._leave(i)
                return
            if self._open[i].tag in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].skipped:
            self._parts.append(data)
            if self._in_link:
                self._links += len(data)

    def _is_around(self, tag: str, about: dict[str, str | None], names: list[str], inside: bool) -> bool:
        """Whether an element holds something around the article instead of a part of it; ``inside`` one, headers are its own."""
        if tag in NEVER or (about.get("role") or "").lower() in ROLES or "hidden" in about or about.get("aria-hidden") == "true":
            return True
        if "display:none" in (about.get("style") or "").replace(" ", "").lower():
            return True
        if tag == "header":
            return not inside
        if tag in NAMES_OF:
            # An article below another one is a comment on it if it says so.
            return inside and tag == "article" and any("comment" in name.lower() for name in names)
        words = [set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) for name in names]
        return any((w & AROUND and not w & LAYOUT) or (not inside and "header" in w and not w & ARTICLE) for w in words)

    def _end_block(self) -> None:
        """Finish the current block of text, and count it for all elements around it."""
        text = " ".join("".join(self._parts).split())
        links, self._parts, self._links, self._in_link = self._links, [], 0, False
        if not text:
            return
        self.blocks.append(text)
        holder = next((e for e in reversed(self._open) if e.tag in BLOCKS), self._open[0])
        if holder.tag in HEADINGS:
            return
        if 2 * links > len(text):
            holder.other += len(text)
        else:
            holder.own += len(text)

    def _leave(self, first: int) -> None:
        """Finish all open elements from this one on, innermost first."""
        while len(self._open) > first:
            element = self._open.pop()
            element.last = len(self.blocks)
            if element.parent:
                element.parent.own += element.own
                element.parent.other += element.other
            if element.tag in BLOCKS - TEXT_ONLY and element.last > element.first and not element.skipped:
                self.containers.append(element)

    def choice(self) -> Element | None:
        """The innermost container with most of the running text; None if the page has no text.

        It grows as long as that only adds headings, and to the outermost container that is named as an article.
        """
        if not self.containers:
            return None
        # Inner containers end before outer ones, and the whole page ends last. One of headings alone is taken whole.
        total = self.containers[-1].own
        best = above = next((c for c in self.containers if c.own >= MOST * total > 0), self.containers[-1])
        while above.parent and above.parent.tag not in ("html", "body"):
            above = above.parent
            named = ARTICLE & set(re.findall("[a-z]+", above.path.split("/")[-1]))
            if above.tag in BLOCKS and (named or (above.own, above.other) == (best.own, best.other)):
                best = above
        return best

    def text(self, paths: list[str]) -> str:
        """The text in the first of these paths that the page has, or in its own choice."""
        found = {path: [c for c in self.containers if c.path == path and c.own] for path in paths}
        chosen = next(filter(None, found.values()), None) or [c for c in [self.choice()] if c]
        if len(chosen) > 1 and re.fullmatch(r"(/(html|body|div|td|tr|table|tbody))*", chosen[0].path):
            # Without names, equal paths may lead to different parts of the page.
            chosen = [max(chosen, key=lambda c: c.own)]
        inside = sorted({i for c in chosen for i in range(c.first, c.last)})
        return "\n".join(self.blocks[i] for i in inside)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, NULL without one."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its ``paths``, most votes first; outer containers of the whole page come last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [Page(html.as_py() or "").choice() for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c and c.path for c in chosen], pa.string())], ["host", "path"])

    votes = (pages.select(host_of(F.col("url")).alias("host"), "html").where(F.col("host").isNotNull())
             .mapInArrow(run, "host string, path string").where(F.col("path").isNotNull()).groupBy("host", "path").count())
    votes = stored(votes, "path-votes")
    enough = votes.groupBy(F.col("host").alias("of")).agg((F.sum("count") * LEAST_VOTES).alias("least"))
    whole = F.regexp_like("path", F.lit(r"^(/html[^/]*)?(/body[^/]*)?$"))
    order = F.array_sort(F.collect_list(F.struct(whole.alias("whole"), (-F.col("count")).alias("votes"), "path")))
    return (votes.join(enough, (F.col("host") == F.col("of")) & (F.col("count") >= F.col("least")))
            .groupBy("host").agg(order.alias("order")).select("host", F.col("order.path").alias("paths")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page`` (struct of all input columns but ``html``) and ``text``, the main text of its ``html``, for every row.

    Blocks of text are joined by a line break; white space inside a block is one space. A page that is empty or NULL, or
    has no running text, has an empty text. Pages without a host in their ``url`` are read on their own. Repeated rows
    stay, and each votes.
    """
    ship_package(pages.sparkSession)
    paths = stored(host_paths(pages).withColumnRenamed("host", "of"), "host-paths")
    if paths.count() <= BROADCAST_PATHS:
        paths = F.broadcast(paths)
    rows = pages.select(packed(pages.drop("html")).alias("page"), pages["html"].alias("html"), host_of(pages["url"]).alias("host"))
    rows = rows.join(paths, F.col("host") == F.col("of"), "left").select("page", "html", "paths")
    schema = rows.select("page", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            for i in range(batch.num_rows):
                texts.append(Page(batch.column(1)[i].as_py() or "").text(batch.column(2)[i].as_py() or []))
                size += len(texts[-1])
                if size > CHARS_AT_ONCE or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(texts, pa.string())], schema.names)
                    texts, first, size = [], i + 1, 0

    return rows.mapInArrow(run, schema)


def page_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: its address, its main text and the number of characters in it."""
    found = main_texts(read_corpus(spark, source_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
