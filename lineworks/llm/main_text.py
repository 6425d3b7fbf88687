"""The main text of web pages, without what the pages of a site repeat.

A page's visible text is cut into blocks.  What lies in an ``article`` or
``main`` element is main text.  Of all other text, two kinds go:

* runs of eight words or more that distinct pages of the same host share, found
  in the host's suffix array;
* text that the markup itself calls a menu, footer, advert, form, comment and
  so on, for what a single page has of these.

What is left, the unique runs, is main text too.  Articles that several pages
carry stay whole, since a repeated article is not boilerplate.

The suffix array of a host covers the word streams of all its pages.  A word
belongs to a repeated run of eight or more exactly if it lies in eight words
that occur on another page too.  So the array is only needed down to that depth:
suffixes with the same first eight words form one interval of it, and an
interval is known by the least and the greatest page in it.  Spark groups the
suffixes into these intervals with a partial step in every task, so neither a
large host nor a menu on every page is sorted in one place.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.byte_words import IS_SPACE, hashes, mixed, runs
from lineworks.session import materialize

RUN_WORDS = 8

# Elements whose content is never shown as text.
HIDDEN = "script style title textarea noscript template iframe object svg math select canvas audio video".split()
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
MAIN = {"article", "main"}
FURNITURE = {"nav", "menu", "aside", "footer", "form", "button", "dialog", "search", "head"}
#: Words of a class, id or role that mark furniture of a page.
MARKS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HOST = re.compile(r"\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t-\r]+")
_PLACE = np.random.default_rng(8).integers(0, 2**64, RUN_WORDS, dtype=np.uint64) | np.uint64(1)

SURE, OPEN, MARKED = "sure", "open", "marked"


@dataclass
class Page:
    """Blocks of a page as (text, kind), in page order."""

    blocks: list[tuple[str, str]] = field(default_factory=list)

    def others(self) -> list[list[str]]:
        """Words outside the main element, a list for each stretch between main blocks."""
        stretches: list[list[str]] = [[]]
        for text, kind in self.blocks:
            if kind == SURE:
                stretches.append([])
            else:
                stretches[-1] += text.split(" ")
        return [x for x in stretches if x]


def _marked(tag: str, attributes: str) -> bool:
    if tag in FURNITURE:
        return True
    if "=" not in attributes or tag in ("html", "body", *MAIN):
        return False
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found)
    return not MARKS.isdisjoint(re.split(r"[^a-z]+", names.lower()))


def read_page(source: str) -> Page:
    """The blocks of an HTML text; unclosed, stray and crossed tags are taken as browsers roughly take them."""
    page, text = Page(), []
    # Open elements as (name, kind of the text in them).
    inside: list[tuple[str, str]] = [("", OPEN)]

    def end_block() -> None:
        said = _SPACE.sub(" ", "".join(text)).strip(" ")
        text.clear()
        if said:
            page.blocks.append((said, inside[-1][1]))

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(inside) - 1, 0, -1):
            if inside[i][0] == tag:
                if any(kind != inside[i - 1][1] for _, kind in inside[i:]):
                    end_block()
                del inside[i:]
                return
            if inside[i][0] in within:
                return

    for _, slash, tag, attributes, said in _PIECE.findall(source):
        if said:
            text.append(html.unescape(said))
        elif tag:
            tag = tag.lower()
            if tag in BLOCKS:
                end_block()
            elif tag == "br":
                text.append(" ")
            if slash:
                close(tag)
            elif tag not in VOID:
                if tag in BLOCKS:
                    close("p", ("div", "article", "section", "td", "li", "blockquote"))
                if tag == "li":
                    close("li", ("ul", "ol", "menu"))
                kind = inside[-1][1]
                if kind != MARKED and (_marked(tag, attributes) or tag == "header" and kind != SURE):
                    kind = MARKED
                elif tag in MAIN and kind == OPEN:
                    kind = SURE
                if kind != inside[-1][1]:
                    end_block()
                inside.append((tag, kind))
    end_block()
    return page


def _suffixes(pages: list[Page]) -> list[np.ndarray]:
    """For each word outside the main elements of each page, a number for the eight words from it on.

    It is 0 where fewer are left before a main element or the end.
    """
    others = [page.others() for page in pages]
    lengths = np.array([len(words) for stretches in others for words in stretches], np.int64)
    data = np.frombuffer(" ".join(word for stretches in others for words in stretches for word in words).encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends, _ = runs(~IS_SPACE[data], np.array([0, len(data)]))
    words = hashes(data, starts, ends)
    first, whole = np.zeros(len(words), np.uint64), len(words) - RUN_WORDS + 1
    if whole > 0:
        first[:whole] = mixed(sum(words[k : k + whole] * _PLACE[k] for k in range(RUN_WORDS))) | np.uint64(1)
    first[np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words)) < RUN_WORDS] = 0
    ends = np.cumsum([sum(map(len, stretches)) for stretches in others])
    return np.split(first.view(np.int64), ends[:-1])


def _host(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _stream(host: str, suffixes: np.ndarray) -> bytes:
    return hashlib.blake2b(host.encode("utf-8", "surrogatepass") + b"\n" + suffixes.tobytes(), digest_size=16).digest()


_MARGIN = "stream binary, host string, suffixes array<long>, page long"
_READ = "page_id long, url string, stream binary, blocks array<struct<text: string, first: int>>"
_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("first", pa.int32())]))
_TEXT = "page_id long, url string, text string, n_chars long, n_repeated long"


def _margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of the text outside main elements, for pages whose host is known."""
    for batch in batches:
        rows = []
        pages = [read_page(source) for source in batch.column("html").to_pylist()]
        for url, page, suffixes in zip(batch.column("url").to_pylist(), pages, _suffixes(pages)):
            host = _host(url)
            if host and suffixes.any():
                whole = hashlib.blake2b("\n".join(text for text, _ in page.blocks).encode("utf-8", "surrogatepass"), digest_size=8)
                rows.append((_stream(host, suffixes), host, suffixes, int.from_bytes(whole.digest(), "big", signed=True)))
        columns = [list(x) for x in zip(*rows)] or [[]] * 4
        types = [pa.binary(), pa.string(), pa.list_(pa.int64()), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["stream", "host", "suffixes", "page"])


def repeated_words(pages: DataFrame) -> DataFrame:
    """Where the text outside main elements repeats other pages of its host.

    Returns ``stream``, which stands for a host and the words of such text, and
    ``starts``, the places in it where eight words begin that another page of
    the host has too.  Pages whose visible text is equal count as one page.
    """
    margins = pages.select("url", "html").mapInArrow(_margins, _MARGIN)
    streams = margins.groupBy("stream", "host", "suffixes").agg(F.min("page").alias("least"), F.max("page").alias("greatest"))
    streams = materialize(streams, "streams")
    suffixes = streams.select("stream", "host", "least", "greatest", F.posexplode("suffixes").alias("place", "suffix")).where("suffix != 0")
    intervals = suffixes.groupBy("host", "suffix").agg(F.min("least").alias("low"), F.max("greatest").alias("high"))
    shared = intervals.where("low != high").select("host", "suffix")
    return suffixes.select("stream", "host", "place", "suffix").join(shared, ["host", "suffix"]).groupBy("stream").agg(F.collect_list("place").alias("starts"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks that may be main text; those outside main elements with the place of their first word in the stream."""
    for batch in batches:
        streams, blocks = [], []
        urls = batch.column("url")
        pages = [read_page(source) for source in batch.column("html").to_pylist()]
        for url, page, suffixes in zip(urls.to_pylist(), pages, _suffixes(pages)):
            kept, at = [], 0
            for text, kind in page.blocks:
                if kind != MARKED:
                    kept.append({"text": text, "first": None if kind == SURE else at})
                if kind != SURE:
                    at += text.count(" ") + 1
            streams.append(_stream(_host(url), suffixes))
            blocks.append(kept)
        columns = [batch.column("page_id"), urls, pa.array(streams, pa.binary()), pa.array(blocks, _BLOCKS)]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "stream", "blocks"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text without its repeated words."""
    for batch in batches:
        texts, repeated = [], []
        for blocks, starts in zip(batch.column("blocks").to_pylist(), batch.column("starts").to_pylist()):
            covered = {start + k for start in starts or () for k in range(RUN_WORDS)}
            parts = []
            for block in blocks:
                text, first = block["text"], block["first"]
                if first is not None and covered:
                    text = " ".join(word for i, word in enumerate(text.split(" "), first) if i not in covered)
                if text:
                    parts.append(text)
            texts.append("\n\n".join(parts))
            repeated.append(len(covered))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(repeated, pa.int64())], ["page_id", "url", "text", "n_chars", "n_repeated"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id``, ``url``, ``text`` with an empty line between blocks,
    its length ``n_chars``, and ``n_repeated``, the words outside main elements
    that other pages of the host repeat.  A null html gives an empty text.
    Rows may repeat; each gives a row.  Pages without a host in their url are
    never compared with others.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    )
    found = repeated_words(rows).withColumnRenamed("stream", "of")
    read = rows.mapInArrow(_read, _READ)
    return read.join(found, F.col("stream") == F.col("of"), "left").select("page_id", "url", "blocks", "starts").mapInArrow(_cut, _TEXT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
