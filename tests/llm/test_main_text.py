"""Main text of made-up pages against a suffix array that is sorted whole."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lineworks.llm.main_text import RUN_WORDS, main_texts, read_page

SCHEMA = "page_id long, url string, html string, text string, stream int, host string"


def kept(source: str) -> list[str]:
    return [text for text, kind in read_page(source).blocks if kind != "marked"]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("", []),
        ("no markup", ["no markup"]),
        ("<p>a &lt;b&gt; &amp;amp; &eacute;&#8364;\n\t c <p>d", ["a <b> &amp; é€ c", "d"]),
        ("<article><h1>T</h1><p><b>x y<br><p>z</p></article><footer>f</footer>", ["T", "x y", "z"]),
        ("<article>a<nav>menu</nav>b<div class='ad wide'>buy</div>c</article>", ["a", "b", "c"]),
        ("<p>one<script>if (a<b) '</p>'</script>two<style>p{}</style></p><!-- <p>no</p> -->", ["onetwo"]),
        ("<div id=comments><p>first!</p></div><p>text", ["text"]),
        ("<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>m</p></main>", ["Title", "m"]),
        ('<p title="a>b">x</p><a href="unclosed', ["x"]),
        ("<ul><li>a<li>b</ul></div></p>3 < 4<script>never closed", ["a", "b", "3 < 4"]),
        ("<nav><ul><li>a</nav><p>after", ["after"]),
        ("<p class='header-text'>kept</p><form>Mail <input> <button>Go</button></form>", ["kept"]),
    ],
)
def test_blocks(source, blocks):
    assert kept(source) == blocks


def by_sorted_suffixes(rows: list[tuple]) -> set[tuple]:
    """Main texts by sorting all suffixes of a host and comparing neighbours of different pages."""
    streams = defaultdict(list)
    for i, (_, url, source, *_) in enumerate(rows):
        page = read_page(source or "")
        whole = tuple(text for text, _ in page.blocks)
        words = []
        for text, kind in page.blocks:
            words += [f"|{i}.{len(words)}"] if kind == "sure" else text.split(" ")
        host = (url or "").partition("://")[2].partition("/")[0].lower()
        streams[host].append((i, whole, words))
    covered = defaultdict(set)
    for host, pages in streams.items():
        if host:
            array = sorted((words[at:], whole, i, at) for i, whole, words in pages for at in range(len(words)))
            groups = defaultdict(list)
            for suffix, whole, i, at in array:
                if len(suffix) >= RUN_WORDS:
                    groups[tuple(suffix[:RUN_WORDS])].append((whole, i, at))
            for found in groups.values():
                if len({whole for whole, *_ in found}) > 1:
                    for _, i, at in found:
                        covered[i].update(range(at, at + RUN_WORDS))
    out = set()
    for i, (page_id, url, source, *_) in enumerate(rows):
        parts, at = [], 0
        for text, kind in read_page(source or "").blocks:
            words = [text] if kind == "sure" else text.split(" ")
            left = [w for k, w in enumerate(words, at) if k not in covered[i]]
            at += len(words)
            if left and kind != "marked":
                parts.append(" ".join(left))
        text = "\n\n".join(parts)
        out.add((page_id, url, text, len(text), len(covered[i])))
    return out


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Made-up sites: shared notices without markup, articles on several pages, nulls, copies and a long page."""
    pick = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]

    def words(n: int) -> str:
        return " ".join(pick.choices(vocabulary, k=n))

    rows = []
    for site in range(5):
        notices, article = [words(n) for n in (5, 8, 20, 40)], words(60)
        for i in range(12):
            notice, own = pick.choice(notices), words(pick.choice([3, 30, 200]))
            body = [
                f"<p>{own}</p><div>{notice}</div>",
                f"<nav>{notices[1]}</nav><article><p>{article}</p></article><p>{notice} {own}</p>",
                f"<div>{notice[: len(notice) // 2]}</div><p>{own}</p>",
            ][i % 3]
            rows.append((100 * site + i, f"https://user@Site{site}.example/{i}".replace("user@", ""), f"<html><body>{body}", "clash", 1, "h"))
    rows += [(900, None, rows[0][2], "", 1, ""), (901, "https://site0.example/x", None, "", 1, ""), (None, "not a url", "<p>x", "", 1, "")]
    return rows + [rows[0], (902, "https://site0.example/mirror", rows[0][2], "", 1, ""), (903, "https://site1.example/", f"<p>{words(50_000)}", "", 1, "")]


def test_main_texts_equal_a_sorted_suffix_array(spark, pages):
    result = main_texts(spark.createDataFrame(pages, SCHEMA).repartition(4))
    assert result.columns == ["page_id", "url", "text", "n_chars", "n_repeated"]
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(pages)
    assert set(rows) == by_sorted_suffixes(pages)
    assert any(r[4] for r in rows)


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
