"""Real files: folder and glob scans, and every sink read back."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from lineworks.sinks import text as T

TREE = {
    "east/sales_v1.csv": "a\nb\n",
    "east/sales_v2.csv": "c\n",
    "east/sales.ctr": "ctl\n",
    "east/notes.CTR": "n\n",
    "east/_SUCCESS": "",
    "east/.hidden": "h\n",
    "east/empty.csv": "",
    "east/old/sales_v0.csv": "o\n",
    "west/sales_v2.csv": "d\ne\n",
    "west/my stock.csv": "f\n",
}


@pytest.fixture()
def tree(workdir):
    for rel, text in TREE.items():
        path = os.path.join(workdir, "tree", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return os.path.join(workdir, "tree")


def values(df):
    return sorted(r.value for r in df.collect())


def test_key_values_round_trip(spark, workdir):
    df = spark.createDataFrame([("a\tb", 1), ("c", 2), ("", 3)], "key string, value long")
    T.write_key_values(df, f"{workdir}/kv", "key", "value")
    back = sorted((r.key, int(r.value)) for r in T.read_key_values(spark, f"{workdir}/kv").collect())
    assert back == [("", 3), ("a\tb", 1), ("c", 2)]
    nulls = spark.createDataFrame([(None, 1)], "key string, value long")
    with pytest.raises(Exception):
        T.write_key_values(nulls, f"{workdir}/bad", "key", "value")


def _export_lines(spark):
    lines = ["1,x,Apple", "2,x,apple", "3,x,,z", "4,x,/e", "5,x,_u", "6,x,.d", "7,x,7",
             '8,"p,q",r', "9,x,\U0001F600!", "1,x,Apple"]
    return spark.createDataFrame([("/exports/e/f.csv", i, v) for i, v in enumerate(lines)],
                                 "path string, line_no long, line string"), lines


@pytest.mark.parametrize("codec,ext", [(None, ".deflate"), ("GzipCodec", ".gz"), ("bzip", ".bz2"), ("lz4", ".lz4"), ("snappy", ".snappy")])
def test_compressed_text_round_trip(spark, workdir, codec, ext):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "value string")
    out = f"{workdir}/z"
    T.compress_text(df, out, codec)
    assert glob.glob(f"{out}/part-*{ext}")
    assert values(T.read_text_lines(spark, out)) == ["a", "b", "c"]


def test_output_inside_input_is_refused(spark, workdir):
    with pytest.raises(ValueError):
        T.check_output_outside_inputs(spark, f"{workdir}/in/out", [f"{workdir}/in"])
    T.check_output_outside_inputs(spark, f"{workdir}/out", [f"{workdir}/in"])


def _parts(folder):
    return sorted(p for p in glob.glob(f"{folder}/part-*") if not p.endswith(".crc"))


def test_sorted_sum_by_key_layout(spark, workdir):
    from lineworks.plans import keyvalues

    lines = ["b\t2", "a\t1", "a\t+5", "zz\t-2", "B\t007", "\t3", "m\t2147483647", "m\t1", "é\t4", "a\t1"]
    df = spark.createDataFrame([("/counts/r/p", i, v) for i, v in enumerate(lines)] + [("/counts/r/p", 1, "a\t1")],
                               "path string, line_no long, line string")
    splits = spark.createDataFrame([("s", 1, "B"), ("s", 2, "m")], "split_set string, position int, bound string")
    out = f"{workdir}/sorted"
    got = {r.key: (r.total, r.range_id) for r in keyvalues.sorted_sum_by_key_job(spark, df, splits, out, split_set="s").collect()}
    assert got == {"": (3, 0), "B": (7, 1), "a": (7, 1), "b": (2, 1), "m": (2147483648, 2), "zz": (-2, 2), "é": (4, 2)}
    keys = []
    for part in _parts(out):
        with open(part, encoding="utf-8") as f:
            part_keys = [ln.rstrip("\n").rsplit("\t", 1)[0] for ln in f]
        rid = int(os.path.basename(part).split("-")[1])
        assert {got[k][1] for k in part_keys} == {rid}
        keys += part_keys
    assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
    bad = df.union(spark.createDataFrame([("/counts/r/p", 99, "x\t5.0")], df.schema))
    with pytest.raises(keyvalues.InvalidValueError):
        keyvalues.sorted_sum_by_key_job(spark, bad, splits, f"{workdir}/never", split_set="s")
    assert not os.path.exists(f"{workdir}/never")


def test_word_count_job_parts_cluster_words(spark, workdir):
    from datetime import datetime

    from lineworks.plans import landing_jobs

    rows = [(i, f"/landing/r/2026-01-01/f{i}.txt", datetime(2026, 1, 1), bytearray(f"w{i % 7} x y w{i % 3}\n".encode()))
            for i in range(40)]
    listing = spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content binary")
    out = f"{workdir}/wc"
    got = {r.word: r.cnt for r in landing_jobs.token_count_job(listing, out, "whitespace", n=3).collect()}
    assert got["x"] == 40 and sum(got.values()) == 160
    seen = set()
    for part in _parts(out):
        with open(part, encoding="utf-8") as f:
            words = [ln.split("\t")[0] for ln in f]
        assert words == sorted(words) and not (set(words) & seen)
        seen |= set(words)


def test_listing_from_a_real_folder(spark, tree):
    from lineworks.plans import landing
    from lineworks.sources.landing import listing_from_folder

    files = listing_from_folder(spark, tree)
    lines = landing.read_lines_of(files, folder=tree)
    got = sorted(r.value for r in lines.collect())
    # every visible file below the folder, the old/ sub-folder included; _SUCCESS and .hidden skipped
    assert got == ["a", "b", "c", "ctl", "d", "e", "f", "n", "o"]
    paths = {r.path for r in lines.select("path").distinct().collect()}
    assert any(p.endswith("/west/my stock.csv") for p in paths)


def test_strict_field_and_sampled_total_order(spark, workdir):
    from lineworks.operators import layout as O
    from lineworks.sources import records as R

    df = spark.createDataFrame([("1,x,Apple",), ("a,b,",)], "line string")
    assert [r.key for r in R.key_by_field(df).collect()] == ["Apple", None]
    with pytest.raises(Exception):
        R.key_by_field(df, strict=True).collect()
    words = spark.createDataFrame([(f"w{i:04d}",) for i in range(500)], "word string")
    O.total_order_sort(words, "word", 4).write.text(f"{workdir}/to")
    seen = []
    for part in _parts(f"{workdir}/to"):
        with open(part, encoding="utf-8") as f:
            seen += [ln.rstrip("\n") for ln in f]
    assert seen == sorted(seen) and len(seen) == 500
