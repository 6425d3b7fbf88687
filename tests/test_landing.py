"""Landing-tree queries compared with the brute-force Python statement."""

from __future__ import annotations

import bz2
import gzip
import re
import zlib
from collections import Counter
from datetime import datetime

import pytest

from lineworks.plans import landing as LQ
from lineworks.plans import landing_jobs as LJ
from lineworks.plans.tables import table
from tests import plain_python_landing as plain


def listing_rows(spark, data_dir):
    return [r.asDict() for r in table(spark, data_dir, "text_files").collect()]


@pytest.fixture(scope="module")
def made_up_listing(spark):
    """A tiny landing tree made up for the test, with every awkward shape."""
    t = datetime(2026, 1, 5, 12, 0, 0)
    later = datetime(2026, 1, 9, 1, 0, 0)
    files = [
        (1, "/landing/east/2026-01-05/a.txt", t, b"a b a\n a\nb  \n\n   \nA\ta,\na\xc2\xa0b\na\x0bb"),
        (2, "/landing/east/2026-01-05/crlf.txt", t, b"x\r\ny\rz\n\r"),
        (3, "/landing/east/2026-01-05/bom.txt", t, b"\xef\xbb\xbfhello world\n"),
        (4, "/landing/east/2026-01-05/only_bom.txt", t, b"\xef\xbb\xbf"),
        (5, "/landing/east/2026-01-05/newline.txt", t, b"\n"),
        (6, "/landing/east/2026-01-05/empty.txt", t, b""),
        (7, "/landing/east/2026-01-05/bad.txt", t, b"ok \xff line\nfine\n\xe2\x82\n"),
        (8, "/landing/west/2026-01-05/z.gz", t, gzip.compress(b"g1 g2\ng3\n")),
        (9, "/landing/west/2026-01-05/z.bz2", t, bz2.compress(b"b1\r\nb2")),
        (10, "/landing/west/2026-01-05/z.deflate", t, zlib.compress(b"d1,d2,,\n")),
        (11, "/landing/west/2026-01-05/_SUCCESS", t, b""),
        (12, "/landing/west/2026-01-05/_tmp_1/part.txt", t, b"hidden\n"),
        (13, "/landing/west/2026-01-05/.swp", t, b"\x00\x01"),
        (14, "/landing/east/2026-01-05/a.txt", later, b"new version\n"),
        (15, "/landing/far east/2026-01-05/old/\U0001f600 x.txt", t, b"\xf0\x9f\x98\x80 emoji\n"),
        (16, "/other/2026-01-05/x.txt", t, b"outside\n"),
    ]
    rows = [dict(file_id=i, path=p, modified_at=m, content=c) for i, p, m, c in files]
    df = spark.createDataFrame(
        [(r["file_id"], r["path"], r["modified_at"], bytearray(r["content"])) for r in rows],
        "file_id long, path string, modified_at timestamp, content binary",
    )
    return rows, df


def spark_lines(df):
    return {(r.path, r.line_no): r.value for r in LQ.read_lines_of(df).collect()}


def python_lines(rows):
    out = {}
    for path, lines in plain.file_lines(rows).items():
        for i, v in enumerate(lines):
            out[(path, i)] = v
    return out


def test_lines_match_plain_python_on_made_up_tree(made_up_listing):
    rows, df = made_up_listing
    got = spark_lines(df)
    assert got == python_lines(rows)
    assert got[("/landing/east/2026-01-05/a.txt", 0)] == "new version"
    assert ("/landing/east/2026-01-05/only_bom.txt", 0) not in got
    assert got[("/landing/east/2026-01-05/newline.txt", 0)] == ""
    assert [got[("/landing/east/2026-01-05/crlf.txt", i)] for i in range(4)] == ["x", "y", "z", ""]
    assert got[("/landing/east/2026-01-05/bad.txt", 0)] == "ok � line"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lines_match_plain_python_on_tables(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = listing_rows(spark, data_dir)
    assert spark_lines(LQ.listing(spark, data_dir)) == python_lines(rows)


@pytest.mark.parametrize("how", ["whitespace", "comma"])
def test_word_count_job_matches_plain_python(spark, sf001, how):
    rows = listing_rows(spark, sf001)
    job = LJ.word_count_job if how == "whitespace" else LJ.comma_token_count_job
    got = {r.word: r.cnt for r in job(spark, sf001).collect()}
    assert got == dict(plain.word_counts(rows, how))


def test_made_up_word_counts(made_up_listing):
    rows, df = made_up_listing
    from lineworks.operators import aggregates as A

    got = {r.word: r.cnt for r in A.word_count(LQ.read_lines_of(df)).collect()}
    expected = plain.word_counts(rows)
    assert got == dict(expected)
    assert got["hello"] == 1 and got["\U0001f600"] == 1 and "hidden" not in got


def test_manifest_and_per_file_counts(spark, sf001):
    rows = listing_rows(spark, sf001)
    lines = plain.file_lines(rows)
    manifest = {r.path: (r.n_lines, r.n_bytes) for r in LQ.file_manifest(spark, sf001).collect()}
    expected = {p: (len(ls), sum(len(x.encode()) for x in ls)) for p, ls in lines.items() if ls}
    assert manifest == expected
    per_file = Counter({(r.path, r.word): r.cnt for r in LQ.word_count_by_file(spark, sf001).collect()})
    want = Counter()
    for p, ls in lines.items():
        for line in ls:
            for tok in plain.tokens_of(line, "whitespace"):
                want[(p, tok)] += 1
    assert per_file == want


def test_word_count_by_region_sums_to_folder_count(spark, sf001):
    rows = listing_rows(spark, sf001)
    by_region = LQ.word_count_by_region(spark, sf001).collect()
    total = Counter()
    for r in by_region:
        total[r.word] += r.cnt
    assert total == plain.word_counts(rows)
    assert {r.region for r in by_region} <= {p.split("/")[2] for p in (x["path"] for x in rows)}


def test_line_ending_profile(made_up_listing):
    rows, df = made_up_listing
    got = {r.path: r for r in LQ.line_ending_profile_of(df).collect()}
    crlf = got["/landing/east/2026-01-05/crlf.txt"]
    assert (crlf.n_lf, crlf.n_crlf, crlf.n_cr, crlf.final_break) == (1, 1, 2, True)
    assert got["/landing/east/2026-01-05/bom.txt"].has_bom
    assert not got["/landing/east/2026-01-05/empty.txt"].final_break
    bz = got["/landing/west/2026-01-05/z.bz2"]
    assert (bz.n_lf, bz.n_crlf, bz.final_break) == (0, 1, False)


def test_invalid_utf8_files(made_up_listing):
    rows, df = made_up_listing
    got = {r.path: (r.first_bad_offset, r.n_bad_lines) for r in LQ.invalid_utf8_files_of(df).collect()}
    assert got == {"/landing/east/2026-01-05/bad.txt": (3, 2)}


def test_line_offsets_and_batches(made_up_listing, workdir):
    rows, df = made_up_listing
    got = {(r.path, r.line_no): (r.batch, r.offset, r.value) for r in LJ.line_batches(df, n=2).collect()}
    assert got[("/landing/east/2026-01-05/crlf.txt", 1)] == (0, 3, "y")
    assert got[("/landing/east/2026-01-05/crlf.txt", 2)] == (1, 5, "z")
    assert got[("/landing/east/2026-01-05/bom.txt", 0)] == (0, 3, "hello world")
    assert got[("/landing/east/2026-01-05/bad.txt", 1)] == (0, 10, "fine")
    # every offset points at the raw bytes of its line
    for r in plain.current_files(rows):
        raw = plain.inflate(r["path"], r["content"])
        for i, line in enumerate(plain.lines_of(plain.text_of(raw))):
            _, off, _ = got[(r["path"], i)]
            assert raw[off:].decode("utf-8", "replace").startswith(line[:1])


def test_line_batch_export_writes_offsets(spark, made_up_listing, workdir):
    rows, df = made_up_listing
    stored = LJ.line_batch_export(df, f"{workdir}/out", n=3)
    text = [r.value for r in spark.read.text(f"{workdir}/out/text").collect()]
    assert len(text) == stored.count()
    assert "3\thello world" in text


def test_selection_by_folders_glob_and_regex(made_up_listing):
    rows, df = made_up_listing
    east = {r.path for r in LQ.path_listing_of(df, folders=["/landing/east/2026-01-05"]).collect()}
    assert "/landing/east/2026-01-05/a.txt" in east and "/landing/east/2026-01-05/empty.txt" in east
    assert all(p.startswith("/landing/east/2026-01-05/") for p in east)
    globbed = {r.path for r in LQ.path_listing_of(df, glob="/landing/{east,west}/*/z.*").collect()}
    assert globbed == {"/landing/west/2026-01-05/z.gz", "/landing/west/2026-01-05/z.bz2", "/landing/west/2026-01-05/z.deflate"}
    dropped = {r.path for r in LQ.path_listing_of(df, glob="/landing/*/*/*", regex="\\.gz$", include=False).collect()}
    assert "/landing/west/2026-01-05/z.gz" not in dropped and "/landing/west/2026-01-05/z.bz2" in dropped
    lines = LQ.scan_selection(df, folders=["/landing/west/2026-01-05/"]).collect()
    assert sorted(r.value for r in lines) == ["b1", "b2", "d1,d2,,", "g1 g2", "g3"]
    assert LQ.scan_selection(df, glob="/nothing/*").count() == 0


def test_skipped_and_versions(made_up_listing):
    rows, df = made_up_listing
    skipped = {r.file_id: r.reason for r in LQ.skipped_files_of(df).collect()}
    assert skipped == {1: "superseded", 6: "empty", 11: "hidden", 12: "hidden", 13: "hidden"}
    versions = {r.path: r for r in LQ.latest_versions_of(df).collect()}
    a = versions["/landing/east/2026-01-05/a.txt"]
    assert (a.file_id, a.n_versions, a.previous_file_id) == (14, 2, 1)


def test_late_files(made_up_listing):
    rows, df = made_up_listing
    late = {r.file_id: r.days_late for r in LQ.late_files_of(df).collect()}
    assert late == {14: 4}


def test_compress_folder_round_trip(spark, made_up_listing, workdir):
    rows, df = made_up_listing
    expected = sorted(v for ls in plain.file_lines(rows).values() for v in ls)
    for codec in ["gzip", "org.example.BZip2Codec", None, "lz4", "SnappyCodec"]:
        out = f"{workdir}/c-{codec}"
        back = sorted(r.value for r in LJ.compress_folder(df, out, codec=codec).collect())
        assert back == expected
    with pytest.raises(ValueError):
        LJ.compress_folder(df, f"{workdir}/bad", codec="zstd")
    with pytest.raises(ValueError):
        LJ.compress_folder(df, "/landing/east/out", folder="/landing/east")


def test_compress_requested_folders(spark, sf001):
    rows = listing_rows(spark, sf001)
    got = {r.request_id: r for r in LJ.compress_requested_folders(spark, sf001).collect()}
    reqs = {r.request_id: r for r in table(spark, sf001, "codec_requests").collect()}
    valid = {r.request_id for r in LJ.codec_request_validation(spark, sf001).collect() if r.valid}
    assert set(got) == valid
    for rid in valid:
        folder = reqs[rid].input_dir.rstrip("/") + "/"
        lines = plain.file_lines(rows, folder)
        assert got[rid].n_lines == sum(len(v) for v in lines.values())
        assert got[rid].n_files == sum(1 for v in lines.values() if v)


def test_sorted_word_count_parts_are_ordered(spark, sf001):
    from lineworks.operators.layout import bounds_of

    res = LJ.sorted_word_count_job(spark, sf001).collect()
    rows = listing_rows(spark, sf001)
    assert {r.word: r.cnt for r in res} == dict(plain.word_counts(rows))
    bounds = bounds_of(table(spark, sf001, "split_points"), "words_50")
    enc = [b.encode() for b in bounds]
    for r in res:
        assert r.range_id == sum(1 for b in enc if b <= r.word.encode())


def test_glob_translation():
    from lineworks.functions.paths import glob_to_regex

    rx = re.compile(glob_to_regex("/a/*/b?.{txt,csv}").replace("\\A", "^").replace("\\z", "$"))
    assert rx.match("/a/x/b1.txt") and rx.match("/a/yy/bz.csv")
    assert not rx.match("/a/x/y/b1.txt") and not rx.match("/a/x/b1.log")
    rx = re.compile(glob_to_regex("/d/[!a-c]*").replace("\\A", "^").replace("\\z", "$"))
    assert rx.match("/d/zed") and not rx.match("/d/abc")


def _profile(raw: bytes):
    n_crlf = raw.count(b"\r\n")
    return (raw.count(b"\n") - n_crlf, n_crlf, raw.count(b"\r") - n_crlf,
            raw[-1:] in (b"\n", b"\r"), raw.startswith(plain.BOM))


def _bad_utf8(raw: bytes):
    try:
        raw.decode("utf-8")
        return None
    except UnicodeDecodeError as e:
        first = e.start
    bad = 0
    for line in re.split(b"\r\n|\r|\n", raw):
        try:
            line.decode("utf-8")
        except UnicodeDecodeError:
            bad += 1
    return (first, bad)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_byte_level_reports_match_plain_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = listing_rows(spark, data_dir)
    current = {r["path"]: plain.inflate(r["path"], bytes(r["content"])) for r in plain.current_files(rows)}
    got = {r.path: (r.n_lf, r.n_crlf, r.n_cr, r.final_break, r.has_bom) for r in LQ.line_ending_profile(spark, data_dir).collect()}
    assert got == {p: _profile(raw) for p, raw in current.items()}
    bad = {r.path: (r.first_bad_offset, r.n_bad_lines) for r in LQ.invalid_utf8_files(spark, data_dir).collect()}
    assert bad == {p: _bad_utf8(raw) for p, raw in current.items() if _bad_utf8(raw) is not None}
    offsets = {(r.path, r.line_no): r.offset for r in LJ.line_batches(LQ.listing(spark, data_dir)).collect()}
    for p, raw in current.items():
        start = 3 if raw.startswith(plain.BOM) else 0
        pos = start
        for i, line in enumerate(plain.lines_of(plain.text_of(raw))):
            assert offsets[(p, i)] == pos
            m = re.compile(rb"\r\n|\r|\n").search(raw, pos)
            pos = m.end() if m else len(raw)


def test_sampled_boundaries_meet_the_balance_bound(spark, sf001):
    from lineworks.plans import keyvalues as KV

    bounds = [r.lower_bound for r in KV.approx_range_boundaries(spark, sf001).orderBy("range_id").collect()]
    keys = sorted({r.key for r in KV.read_key_values(spark, sf001).collect()}, key=lambda s: s.encode())
    n = KV.KEY_RANGES
    assert bounds == sorted(bounds, key=lambda s: s.encode()) and len(bounds) <= n - 1
    enc = [b.encode() for b in bounds]
    sizes = Counter(sum(1 for b in enc if b <= k.encode()) for k in keys)
    for rid in range(len(bounds) + 1):
        assert 0.5 / n <= sizes[rid] / len(keys) <= 2 / n


def test_sampled_sorted_word_count(spark, sf001, workdir):
    rows = listing_rows(spark, sf001)
    res = LJ.sampled_sorted_token_count_job(LQ.listing(spark, sf001), f"{workdir}/ss", n=6, fraction=0.5).collect()
    assert {r.word: r.cnt for r in res} == dict(plain.word_counts(rows))
    parts = sorted(p for p in __import__("glob").glob(f"{workdir}/ss/text/part-*") if not p.endswith(".crc"))
    words = []
    for part in parts:
        with open(part, encoding="utf-8") as f:
            words += [ln.rstrip("\n").rsplit("\t", 1)[0] for ln in f]
    assert [w.encode() for w in words] == sorted(w.encode() for w in words)
    by_range = Counter(r.range_id for r in res)
    assert len(by_range) == 6 and all(0.5 / 6 <= v / len(res) <= 2 / 6 for v in by_range.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registered_scans_match_plain_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = listing_rows(spark, data_dir)
    newest = {}
    for r in rows:
        cur = newest.get(r["path"])
        if cur is None or (r["modified_at"], r["file_id"]) > (cur["modified_at"], cur["file_id"]):
            newest[r["path"]] = r
    dated = re.compile(r"^/landing/[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/_.][^/]*$")
    globbed = re.compile(r"^/landing/[^/]*/[^/]*/[^/_.][^/]*$")

    def lines_of(pattern):
        out = {}
        for p, r in newest.items():
            if pattern.match(p):
                for i, v in enumerate(plain.lines_of(plain.text_of(plain.inflate(p, bytes(r["content"]))))):
                    out[(p, i)] = v
        return out

    got_dirs = {(r.path, r.line_no): r.value for r in LQ.dir_listing_scan_job(spark, data_dir).collect()}
    got_glob = {(r.path, r.line_no): r.value for r in LQ.glob_selection_scan_job(spark, data_dir).collect()}
    assert got_dirs == lines_of(dated)
    assert got_glob == lines_of(globbed)
