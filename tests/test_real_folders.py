"""Jobs over real folders, whose files are cut into many small blocks so that several tasks share one."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import pytest

from lineworks.functions.codecs import CODEC_EXTENSIONS, UnknownCodecError
from lineworks.plans import copy_folder, file_jobs
from lineworks.sources.numbered_lines import numbered_lines

BOM = b"\xef\xbb\xbf"


def made_up_files() -> dict[str, bytes]:
    """Random lines with every kind of line end, marks, invalid bytes and names that need quoting."""
    pick = random.Random(8)

    def text(lines: int, ends: list[bytes]) -> bytes:
        words = [b"a", b"bb", "é".encode(), b"", b" ", b"\t", b"\xff", b"x" * 300, "日本".encode(), b",", b"7"]
        return b"".join(b" ".join(pick.choices(words, k=pick.randint(0, 6))) + pick.choice(ends) for _ in range(lines))

    return {
        "large.txt": text(4000, [b"\n", b"\n", b"\r\n", b"\r"]),
        "sub folder/a+b%20é.txt": BOM + text(700, [b"\r\n"]),
        "lf": text(500, [b"\n"]) + b"no end",
        "marked, no end": BOM + b"x",
        "only mark": BOM,
        "breaks": b"\n\n\r\n\r\r",
        "empty": b"",
        "cr at end": b"a\nb\r",
        "packed.gz": gzip.compress(BOM + b"one\r\ntwo\n\nfour"),
        "_hidden/x": b"not read\n",
        ".dot": b"not read\n",
    }


@pytest.fixture(scope="module")
def files() -> dict[str, bytes]:
    return made_up_files()


@pytest.fixture()
def folder(files, workdir) -> str:
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{workdir}/in/{name}"), exist_ok=True)
        with open(f"{workdir}/in/{name}", "wb") as f:
            f.write(content)
    return f"{workdir}/in"


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def plain_lines(content: bytes) -> list[tuple[int, bytes]]:
    """(offset, line) of each line."""
    start = len(BOM) if content.startswith(BOM) else 0
    out = []
    while start < len(content):
        end = re.compile(rb"\r\n|\r|\n").search(content, start)
        out.append((start, content[start : end.start() if end else len(content)]))
        start = end.end() if end else len(content)
    return out


def expected_lines(files: dict[str, bytes]) -> dict[str, list[tuple[int, str]]]:
    shown = {n: gzip.decompress(c) if n.endswith(".gz") else c for n, c in files.items() if n[0] not in "._"}
    return {n: [(at, line.decode(errors="replace")) for at, line in plain_lines(c)] for n, c in shown.items()}


def test_numbered_lines_of_one_block_are_the_same(spark, folder, files):
    rows = {(r.path, r.line_no, r.offset, r.value) for r in numbered_lines(spark, folder).collect()}
    plain = {n: x for n, x in expected_lines(files).items() if not n.endswith(".gz")}
    assert rows == {(f"{folder}/{n}", i, at, line) for n, lines in plain.items() for i, (at, line) in enumerate(lines)}


def test_compressed_copies_hold_the_same_lines(spark, folder, files, workdir):
    expected = Counter(line for lines in expected_lines(files).values() for _, line in lines)
    for codec, extension in CODEC_EXTENSIONS.items():
        out = f"{workdir}/{codec}"
        assert Counter(r.value for r in file_jobs.compress(spark, folder, out, f"org.example.{codec.upper()}Codec").collect()) == expected
        assert glob.glob(f"{out}/part-*{extension}")
    with pytest.raises(UnknownCodecError):
        file_jobs.compress(spark, folder, f"{workdir}/never", " gzip")
    assert not os.path.exists(f"{workdir}/never")
    for overlapping in (folder, f"{folder}/out", workdir):
        with pytest.raises(ValueError, match="overlap"):
            file_jobs.compress(spark, folder, overlapping)


def test_copy_holds_every_file(spark, folder, files, workdir):
    rows = {tuple(r) for r in copy_folder.copy_folder(spark, folder, f"{workdir}/copy").collect()}
    assert rows == {(n, len(c), hashlib.sha256(c).hexdigest()) for n, c in files.items()}
    for name, content in files.items():
        with open(f"{workdir}/copy/{name}", "rb") as f:
            assert f.read() == content
    os.makedirs(f"{workdir}/other")
    with open(f"{workdir}/other/lf", "wb") as f:
        f.write(b"mine")
    with pytest.raises(FileExistsError):
        copy_folder.copy_folder(spark, folder, f"{workdir}/other")
    assert os.listdir(f"{workdir}/other") == ["lf"]


def test_copy_that_differs_is_an_error(spark, folder, workdir, monkeypatch):
    monkeypatch.setattr(copy_folder, "_read_back", lambda folder: lambda name: (0, "other"))
    with pytest.raises(copy_folder.CopyDiffersError):
        copy_folder.copy_folder(spark, folder, f"{workdir}/copy")


def test_merge_reads_earlier_outputs(spark, workdir):
    for region, lines in {"far east": "a\t5000000000\n\t2\nb\t1\n", "west": "a\t1\nc\t+3\n"}.items():
        os.makedirs(f"{workdir}/in/region={region}")
        with open(f"{workdir}/in/region={region}/part-0", "w") as f:
            f.write(lines)
    merged = file_jobs.merge_counts(spark, f"{workdir}/in", f"{workdir}/out", ["b", "c"])
    assert {tuple(r) for r in merged.select("word", "cnt", "n_regions", "range_id").collect()} == {
        ("a", 5000000001, 2, 0), ("", 2, 1, 0), ("b", 1, 1, 1), ("c", 3, 1, 2),
    }
    parts = []
    for path in sorted(glob.glob(f"{workdir}/out/text/part-*")):
        with open(path) as f:
            parts.append(f.read())
    assert parts == ["\t2\na\t5000000001\n", "b\t1\n", "c\t3\n"]
    with open(f"{workdir}/in/region=west/part-1", "w") as f:
        f.write("d\t1.5\n")
    with pytest.raises(Exception, match="not a count"):
        file_jobs.merge_counts(spark, f"{workdir}/in", f"{workdir}/out2", ["b"])
