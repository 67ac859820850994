"""Extract the main text of web pages, with the help of other pages of their host.

Every page proposes the container that holds most of its running text, named by the tags
and classes from the root down to it. Pages of one host share a layout, so their votes
decide which container has the article, and all pages are read from there. A page
without that container is read from the one it proposed itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.url_rules import url_host
from skein.session import run_folder

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that part the text into blocks.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)

#: Elements that a page's text may be found in.
_CONTAINERS = frozenset("article blockquote body div html main section table tbody td tr".split())

#: Elements that never hold main text.
_DROPPED = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script"
    " select style svg template textarea title".split()
)

#: Class names and ids of elements that are not part of the article.
_DROPPED_CLASSES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie"
    " cookies copyright disqus footer login masthead menu nav navbar navigation newsletter notice"
    " notices notification pagination popup promo promotion related replies respond share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that such a name may have besides, as in "comments-area"; "has-sidebar" tells of the page.
_NEUTRAL_WORDS = frozenset(
    "area block body bottom box button buttons container footer header inner item left links list main"
    " page post posts primary reader readers right secondary section site text top user users visitor wrap wrapper".split()
)

#: An element with this share of a page's running text is no side matter, whatever its class.
_MOST_TEXT = 0.8

#: Characters outside links that make a block a paragraph.
_PARAGRAPH = 40
#: A container is part of the one around it if that has so many times its text.
_MORE_TEXT = 1.2

#: A start tag ends an open element of these tags: a paragraph can't hold another.
_ENDS_BEFORE = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}


@lru_cache(maxsize=10_000)
def _names_side_matter(classes: str) -> bool:
    """Whether one of these names, as a whole, is that of an element outside the article."""
    for name in classes.split():
        words = set(re.findall(r"[a-z]+", name))
        if words & _DROPPED_CLASSES and words <= _DROPPED_CLASSES | _NEUTRAL_WORDS:
            return True
    return False


@dataclass
class _Element:
    tag: str
    dropped: bool
    container: int
    side: int = 0


@dataclass
class _Side:
    """A form, or an element whose class says that it is not part of the article."""

    parent: int
    chars: int = 0
    has_article: bool = False
    has_main: bool = False


@dataclass
class _Container:
    parent: int
    label: str
    tag: str = ""
    score: float = 0.0
    chars: int = 0
    has_paragraph: bool = False


@dataclass
class _Block:
    container: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class PageText(HTMLParser):
    """The blocks of text of one page and the containers that they lie in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.containers = [_Container(-1, "")]
        self.blocks: list[_Block] = []
        self._open = [_Element("", False, 0)]
        self._links = 0
        self._sides = [_Side(0)]
        self._has_article = False
        self._in_sides: list[tuple[_Block, int, int, int]] = []
        self._new_block()
        self.feed(html)
        self.close()
        self._drop_sides()
        self._score()

    def _new_block(self) -> None:
        if not self.blocks or self.blocks[-1].parts:
            self.blocks.append(_Block(0))
        self.blocks[-1].container = self._open[-1].container

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_open(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
            self._end_open(_ENDS_BEFORE.get(tag, ()))
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID:
            if tag in _BLOCKS:
                self._new_block()
            return
        parent = self._open[-1]
        named = dict(attrs)
        classes = f"{named.get('class') or ''} {named.get('id') or ''}".lower()
        container = parent.container
        if tag in _CONTAINERS:
            label = ".".join([tag, *sorted(set(re.findall(r"[a-z]+", classes)))])
            self.containers.append(_Container(parent.container, label, tag))
            container = len(self.containers) - 1
        side = parent.side
        # Some pages lie in one form as a whole.
        if tag == "form" or _names_side_matter(classes):
            if tag not in ("html", "body", "article", "main", "header"):
                self._sides.append(_Side(side))
                side = len(self._sides) - 1
        elif tag in ("article", "main") and not parent.dropped:
            self._note_article(tag, side)
        self._open.append(_Element(tag, parent.dropped or self._is_dropped(tag), container, side))
        self._links += tag == "a"
        if tag in _BLOCKS:
            self._new_block()

    def _is_dropped(self, tag: str) -> bool:
        if tag == "header":
            return not any(e.tag in ("article", "main") for e in self._open)
        return tag in _DROPPED

    def _note_article(self, tag: str, side: int) -> None:
        self._has_article |= side == 0
        while side:
            self._sides[side].has_article = True
            self._sides[side].has_main |= tag == "main"
            side = self._sides[side].parent

    def _drop_sides(self) -> None:
        """Take out the text of side matter.

        An element that holds the main element stays, and if no article lies outside such
        elements, so does one with an article or most of the text.
        """
        if not self._in_sides:
            return
        running = sum(sum(map(len, b.parts)) - b.linked for b in self.blocks)
        for block, at, linked, side in self._in_sides:
            self._sides[side].chars += len(block.parts[at]) - linked
        for side in reversed(self._sides[1:]):
            self._sides[side.parent].chars += side.chars
        dropped = [False]
        for side in self._sides[1:]:
            holds_text = side.has_article or side.chars > _MOST_TEXT * running
            kept = side.has_main or (holds_text and not self._has_article)
            dropped.append(dropped[side.parent] or not kept)
        for block, at, linked, side in self._in_sides:
            if dropped[side]:
                block.parts[at] = ""
                block.linked -= linked

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _end_open(self, tags: tuple[str, ...]) -> None:
        """End an open element of these tags, unless a container lies between."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                self._cut(at)
                return
            if self._open[at].tag in _CONTAINERS or self._open[at].tag in ("ul", "ol", "dl"):
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                self._cut(at)
                break
            if tag not in _BLOCKS and self._open[at].tag in _BLOCKS and tag not in _DROPPED:
                break
        if tag in _BLOCKS:
            self._new_block()

    def _cut(self, at: int) -> None:
        self._links -= sum(e.tag == "a" for e in self._open[at:])
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not self._open[-1].dropped:
            block = self.blocks[-1]
            linked = len(data) * (self._links > 0)
            if self._open[-1].side:
                self._in_sides.append((block, len(block.parts), linked, self._open[-1].side))
            block.parts.append(data)
            block.linked += linked

    def _score(self) -> None:
        """Text counts for its container, and less for each one further out; links don't."""
        for block in self.blocks:
            plain = sum(map(len, block.parts)) - 2 * block.linked
            at, share = block.container, 1
            self.containers[at].chars += max(0, plain)
            self.containers[at].has_paragraph |= plain >= _PARAGRAPH
            while at > 0 and share <= 5:
                self.containers[at].score += max(0, plain) / share
                at, share = self.containers[at].parent, share + 1
        for container in reversed(self.containers[1:]):
            self.containers[container.parent].chars += container.chars

    def best_path(self) -> str | None:
        """The labels down to the article around the container with most text."""
        at = max(range(len(self.containers)), key=lambda i: self.containers[i].score)
        if self.containers[at].score <= 0:
            return None
        at = self._article_around(at)
        labels = []
        while at > 0:
            labels.append(self.containers[at].label)
            at = self.containers[at].parent
        return "/".join(reversed(labels))

    def _article_around(self, at: int) -> int:
        """The outermost article or main element, or else container, that a text goes on in.

        A part of an article can hold most of its text, but not its title and lead.
        """
        around = [at]
        while self.containers[around[-1]].parent > 0:
            around.append(self.containers[around[-1]].parent)
        named = [i for i in around if self.containers[i].tag in ("article", "main")]
        if named:
            return named[-1]
        for outer in around[1:]:
            container = self.containers[outer]
            if container.has_paragraph or container.chars >= _MORE_TEXT * self.containers[at].chars:
                at = outer
        return at

    def text_in(self, path: str) -> str | None:
        """The blocks in all containers of this path, or None if the page has none."""
        labels = path.split("/")
        reached = [0]
        for container in self.containers[1:]:
            depth = reached[container.parent]
            if depth == len(labels):
                reached.append(depth)  # inside a container of the path
            else:
                fits = depth >= 0 and container.label == labels[depth]
                reached.append(depth + 1 if fits else -1)
        if len(labels) not in reached:
            return None
        texts = (
            " ".join("".join(b.parts).split())
            for b in self.blocks
            if reached[b.container] == len(labels)
        )
        return "\n\n".join(filter(None, texts))


def _best_paths(pages: pa.Array) -> pa.Array:
    return pa.array([PageText(p.as_py() or "").best_path() for p in pages], pa.string())


def _texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
    found = []
    for page, path in zip(pages, paths, strict=True):
        parsed = PageText(page.as_py() or "")
        text = parsed.text_in(path.as_py()) if path.is_valid else None
        if not text:
            own = parsed.best_path()
            text = parsed.text_in(own) if own else ""
        found.append(text or "")
    return pa.array(found, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space in a block is one space, and blocks are parted by an empty line. The text
    of a null or empty page, or of one without running text, is empty. Pages whose url is
    null or has no host vote together. The winning paths are stored first: with their size
    known, Spark sends them to the pages if they are few, and sorts both sides only if not.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"))
    vote = F.arrow_udf(_best_paths, "string")
    votes = rows.select("host", vote("html").alias("path")).where("path IS NOT NULL")
    winners = (
        votes.groupBy("host", "path")
        .count()
        .groupBy("host")
        .agg(F.max(F.struct("count", "path")).alias("winner"))
        .select("host", "winner.path")
    )
    stored = run_folder(pages.sparkSession, "page-paths")
    winners.write.parquet(stored)
    winners = pages.sparkSession.read.parquet(stored)
    read = F.arrow_udf(_texts, "string")
    return (
        rows.join(winners, "host", "left")
        .select("page_id", "url", read("html", "path").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
