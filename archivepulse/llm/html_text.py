"""Main text of web pages: the article without menus, notices, adverts and other frame text.

Most pages mark their article, and frame elements say what they are.  Where the mark-up
leaves it open, the host decides: text of pages that mark no article, and elements of an
article whose names may mean frame or text.  The token streams of the host's pages are put
together and sorted in suffix arrays.  Stretches that stand on several pages are boilerplate
if those pages have other text that differs, and the runs between them are the page's own
text.  Copies of a page thus keep their text.  Of a block, only stretches go or the whole.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table
from archivepulse.session import fresh_location

#: Tokens that a stretch must share with another page of its host to be boilerplate.
STRETCH = 8

#: Up to so many host names are sent to every task; more are joined by a shuffle.
MOST_SENT = 100_000

#: Elements whose content is not text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object"}
#: Elements of a page's frame.
FRAME = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class, id or role that mark an element as frame.
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "sidebar", "sponsored", "subscribe",
}
#: Words that may mark links to elsewhere or name what a text is about.
OPEN_WORDS = {"related", "share", "social"}
#: Elements that end the block before them.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *FRAME,
}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CELLS = ("td", "th")
_ROWS = (*_CELLS, "tr")
#: Elements that a start tag ends where they have no end tag, and the elements that shield those outside them.
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
    "tr": (_ROWS, ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ((*_ROWS, "tbody", "thead", "tfoot"), ("table",))),
    "body": (("head",), ()),
}
#: No end tag reaches out of these, except those of the table itself.
SHIELDS = ("table", "td", "th", "caption")
_TABLE = {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"}
#: Blocks that may stand inside a paragraph.
_IN_PARAGRAPH = {"button", "select"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S,
)
_MARKS = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


#: What an element's name and marks say about its text.
TEXT, OPEN, FRAMED = 0, 1, 2


def _kind(name: str, attributes: str) -> int:
    if name in FRAME:
        return FRAMED
    if not attributes or name in ("html", "body", "article", "main"):
        return TEXT
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(attributes)).lower()
    words = set(re.split(r"[^a-z0-9]+", marks))
    if words & FRAME_WORDS or _HIDDEN.search(attributes):
        return FRAMED
    return OPEN if words & OPEN_WORDS else TEXT


class _Open:
    """The open elements of a page, and how many of them are articles, frame or left open."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []
        self.articles = 0
        self.kinds = [0, 0, 0]

    def last(self, names: Iterable[str]) -> int:
        """Place of the innermost open element of these names, or -1."""
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def add(self, name: str, kind: int) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        if name in BLOCKS:
            self.blocks.append(len(self.stack))
        self.stack.append((name, kind))
        self.articles += name in ("article", "main")
        self.kinds[kind] += 1

    def cut(self, place: int) -> None:
        """Ends the element at ``place`` and all inside it."""
        while len(self.stack) > place:
            name, kind = self.stack.pop()
            self.places[name].pop()
            if name in BLOCKS:
                self.blocks.pop()
            self.articles -= name in ("article", "main")
            self.kinds[kind] -= 1

    def ended_by_start(self, name: str) -> int:
        """Place of the outermost element that a start tag ends, or the stack's size."""
        ends = []
        if name in BLOCKS and name not in _IN_PARAGRAPH:
            ends.append((("p",), (*SHIELDS, "button")))
        if name in ENDED_BY:
            ends.append(ENDED_BY[name])
        found = [self.last((n,)) for names, shields in ends for n in names if self.last((n,)) > self.last(shields)]
        return min(found, default=len(self.stack))

    def ended_by_end(self, name: str) -> int:
        """Place of the element that an end tag ends, or the stack's size if it ends none."""
        place = self.last((name,))
        if name not in BLOCKS:
            shield = self.blocks[-1] if self.blocks else -1
        elif name in ("article", "main", "body", "html"):
            shield = -1
        else:
            shield = self.last(("table",) if name in _TABLE - {"table"} else () if name == "table" else SHIELDS)
        return place if place > shield else len(self.stack)


def page_blocks(page: str) -> tuple[list[str], list[tuple[int, str, bool]]]:
    """The blocks of the page's article, and (place, block, left open) of all its other text.

    Places number all blocks of the page.  Without an article all text but frame is left open.
    """
    article: list[str] = []
    other: list[tuple[int, str, bool, bool]] = []
    parts: list[str] = []
    opened = _Open()

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip(" ")
        parts.clear()
        if text and opened.articles and not opened.kinds[OPEN] and not opened.kinds[FRAMED]:
            article.append(text)
        elif text:
            other.append((len(article) + len(other), text, not opened.kinds[FRAMED], opened.articles > 0))

    at = 0
    while True:
        tag = _TAG.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        ending, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
        if name in RAW and not ending:
            found = re.compile(rf"(?i)</{re.escape(name)}\b[^>]*>").search(page, at)
            at = found.end() if found else len(page)
            continue
        kind = TEXT if ending or name in VOID else _kind(name, attributes)
        place = opened.ended_by_end(name) if ending else opened.ended_by_start(name)
        if name in BLOCKS or kind or any(k for _, k in opened.stack[place:]):
            close()
        opened.cut(place)
        if not ending and name not in VOID:
            opened.add(name, kind)
    close()
    marked = bool(article) or any(free and inside for _, _, free, inside in other)
    return article, [(at, text, free and (inside or not marked)) for at, text, free, inside in other]


_STREAMS = "page_id long, url string, article array<string>, places array<int>, tokens array<string>, block array<int>"


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's article by blocks, and the tokens of its other text.

    ``places`` and ``block`` number the blocks; a token's block is -1 unless it is left open.
    """
    for batch in batches:
        found: list[list] = [[], [], [], []]
        for page in batch.column("html").to_pylist():
            article, other = page_blocks(page or "")
            taken = {at for at, _, _ in other}
            words = [text.split(" ") for _, text, _ in other]
            found[0].append(article)
            found[1].append([k for k in range(len(article) + len(other)) if k not in taken])
            found[2].append([w for text in words for w in text])
            found[3].append([at if free else -1 for (at, _, free), text in zip(other, words, strict=True) for _ in text])
        kinds = [pa.string(), pa.int32(), pa.string(), pa.int32()]
        columns = [pa.array(x, pa.list_(k)) for x, k in zip(found, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "article", "places", "tokens", "block"]
        )


def stretch_ranks(tokens: np.ndarray, stretch: int) -> np.ndarray:
    """Rank of each suffix of a stream of numbers among all, by its first ``stretch`` tokens.

    The suffix array is built by doubling: ranks by some tokens, paired with the ranks of the
    suffixes that begin as many tokens later, give those by twice as many.  Suffixes with
    equal ranks are neighbours in it that share a stretch.
    """
    ranks, done = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while done < stretch:
        step = min(done, stretch - done)
        later = np.r_[ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)]
        ranks = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1].astype(np.int64)
        done += step
    return ranks


def _suffix_arrays(stretch: int) -> Callable:
    """Names the stretch at each start of every page; equal names are equal stretches of one host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, pages = batch.column("host").to_pylist(), batch.column("tokens").to_pylist()
            numbers: dict[tuple[str, str], int] = {}
            stream = [numbers.setdefault((host, t), len(numbers)) for host, page in zip(hosts, pages, strict=True) for t in page]
            ranks = stretch_ranks(np.array(stream, np.int64), stretch).tolist() if stream else []
            names: dict[int, int] = {}
            out, begin = [], 0
            for host, page in zip(hosts, pages, strict=True):
                own = []
                # Starts whose stretch would run into the next page are left out.
                for at in range(len(page) - stretch + 1):
                    rank = ranks[begin + at]
                    if rank not in names:
                        text = " ".join([host, *page[at : at + stretch]]).encode("utf-8", "replace")
                        names[rank] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)
                    own.append(names[rank])
                out.append(own)
                begin += len(page)
            rest = [c for c in batch.schema.names if c not in ("host", "tokens")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(out, pa.list_(pa.int64()))], [*rest, "stretches"]
            )

    return run


def _give_back(gone: np.ndarray, block: np.ndarray, stretch: int) -> None:
    """Keeps what a stretch takes off the end of a block, such as an article's first word after a menu."""
    if not len(gone):
        return
    edges = np.flatnonzero(np.r_[True, (gone[1:] != gone[:-1]) | (block[1:] != block[:-1]), True])
    first, sizes = edges[:-1], np.diff(edges)
    part = (sizes < stretch) & (sizes < np.bincount(block + 1)[block[first] + 1])
    gone[np.repeat(part, sizes)] = False


def _own_runs(stretch: int) -> Callable:
    """Joins up the article and what the stretches at ``repeats`` leave of the text left open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = ("article", "places", "tokens", "block", "repeats")
        for batch in batches:
            out = []
            for article, places, tokens, block, repeats in zip(*(batch.column(c).to_pylist() for c in used), strict=True):
                gone = np.zeros(len(tokens), bool)
                for at in repeats or ():
                    gone[at : at + stretch] = True
                _give_back(gone, np.array(block, np.int64), stretch)
                kept = {k: [text] for k, text in zip(places, article, strict=True)}
                for token, k, drop in zip(tokens, block, gone.tolist(), strict=True):
                    if k >= 0 and not drop:
                        kept.setdefault(k, []).append(token)
                out.append("\n".join(" ".join(kept[k]) for k in sorted(kept)))
            rest = [c for c in batch.schema.names if c not in used]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(out, pa.string())], [*rest, "text"])

    return run


def main_text(pages: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line breaks and white space inside a block is one space.  A null or
    empty page has an empty text; a null url is a host of its own.  Pages of a host with
    equal text count as one when stretches are compared, and all come back.  Other columns
    are ignored.
    """
    spark = ready(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), *(F.col(c).cast("string") for c in ("url", "html")))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]*)", 1)), F.lit(""))
    # Pages are costly to parse, so their text is stored.
    streams = (
        rows.mapInArrow(_streams, _STREAMS)
        .withColumns({"host": host, "open": F.exists("block", lambda k: k >= 0), "other": F.xxhash64("article")})
        .withColumn("page", F.xxhash64("host", "other", "tokens"))
    )
    where = fresh_location(spark, "page-streams")
    streams.write.option("compression", "zstd").parquet(where)
    streams = spark.read.schema(streams.schema).parquet(where)
    clear = streams.where("not open").select("page_id", "url", F.array_join("article", "\n").alias("text"))
    undecided = streams.where("open").select("page_id", "page", "url", "article", "places", "tokens", "block")

    # Equal stretches are summed up where they are read, so text on every page leaves each task once.
    asked = streams.where("open").select("host").distinct()
    if asked.count() <= MOST_SENT:
        asked = F.broadcast(asked)
    suffixes = (
        streams.where(F.size("tokens") >= stretch)
        .join(asked, "host", "left_semi")
        .select("page_id", "page", "open", "other", (F.size("article") > 0).alias("marked"), "host", "tokens")
        .mapInArrow(
            _suffix_arrays(stretch),
            "page_id long, page long, open boolean, other long, marked boolean, stretches array<long>",
        )
        .select("page_id", "page", "open", "other", "marked", F.posexplode("stretches").alias("at", "suffix"))
    )
    shared = suffixes.groupBy("suffix").agg(
        F.min("page").alias("low"), F.max("page").alias("high"), F.max("open").alias("asked")
    )
    shared = suffixes.join(shared.where("asked and low < high").select("suffix"), "suffix", "left_semi").checkpoint()

    def with_places(found: DataFrame, how: str) -> DataFrame:
        places = found.groupBy(F.col("page_id").alias("of"), F.col("page").alias("same")).agg(
            F.collect_set("at").alias("repeats"), F.collect_set("suffix").alias("suffixes")
        )
        return undecided.join(places, F.expr("page_id <=> of and page = same"), how)

    # What a page has besides its shared stretches; less than a stretch is no text of its own.
    rest = (
        with_places(shared.where("open"), "inner")
        .select("suffixes", "article", "places", "tokens", "block", "repeats")
        .mapInArrow(_own_runs(stretch), "suffixes array<long>, text string")
        .where(F.size(F.split("text", r"\s")) >= stretch)
        .select(F.explode("suffixes").alias("suffix"), F.xxhash64("text").alias("other"))
    )
    boilerplate = (
        rest.union(shared.where("marked and not open").select("suffix", "other"))
        .groupBy("suffix")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
        .where("low < high")
        .select("suffix")
    )
    own = (
        with_places(shared.where("open").join(boilerplate, "suffix", "left_semi"), "left")
        .select("page_id", "url", "article", "places", "tokens", "block", "repeats")
        .mapInArrow(_own_runs(stretch), "page_id long, url string, text string")
    )
    return clear.union(own)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the pages table and its length in code points."""
    return main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
