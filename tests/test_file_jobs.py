"""The file-to-file jobs on a small folder tree written by the test."""

from __future__ import annotations

import bz2
import glob
import gzip
import os

import pytest

from lineworks.plans import file_jobs, keyvalues
from lineworks.sinks import text as T


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture()
def folders(workdir):
    root = f"{workdir}/in"
    _write(f"{root}/text/a.txt", b"a b a\r\n a\nb  \n\n")
    _write(f"{root}/text/b.gz", gzip.compress(b"x,y,\nb\n"))
    _write(f"{root}/text/_SUCCESS", b"")
    _write(f"{root}/kv/p1", b"b\t2\na,c\t1\na,c\t+5\n")
    _write(f"{root}/kv/p2.bz2", bz2.compress(b"B\t007\n\t3\nm\t2147483647\nm\t1\n"))
    _write(f"{root}/csv/o1.csv", b"1,x,Apple\n2,x,apple\n3,x,,z\n")
    _write(f"{root}/csv/o1.ctr", b"CTL\n")
    return root


def test_word_and_comma_counts(spark, folders, workdir):
    wc = {r.word: r.cnt for r in file_jobs.word_count(spark, f"{folders}/text", f"{workdir}/wc", n=2).collect()}
    assert wc == {"a": 3, "b": 3, "": 2, "x,y,": 1}
    cc = {r.word: r.cnt for r in file_jobs.comma_count(spark, f"{folders}/text", f"{workdir}/cc").collect()}
    assert cc == {"a b a": 1, " a": 1, "b  ": 1, "": 1, "x": 1, "y": 1, "b": 1}
    with pytest.raises(ValueError):
        file_jobs.word_count(spark, f"{folders}/text", f"{folders}/text/out")


def test_sorted_jobs(spark, folders, workdir):
    keys = {r.word: (r.cnt, r.range_id) for r in file_jobs.sorted_key_count(
        spark, f"{folders}/kv", f"{workdir}/sk", bounds=["a", "c"]).collect()}
    assert keys == {"": (1, 0), "B": (1, 0), "a": (2, 1), "b": (1, 1), "c": (2, 2), "m": (2, 2)}
    sums = {r.key: r.total for r in file_jobs.sorted_sum(spark, f"{folders}/kv", f"{workdir}/ss", n=3).collect()}
    assert sums == {"b": 2, "a,c": 6, "B": 7, "": 3, "m": 2147483648}
    _write(f"{folders}/kv/bad", b"z\t1.5\n")
    with pytest.raises(keyvalues.InvalidValueError):
        file_jobs.sorted_sum(spark, f"{folders}/kv", f"{workdir}/never", n=3)


def test_empty_input_folder(spark, workdir):
    os.makedirs(f"{workdir}/empty")
    assert file_jobs.word_count(spark, f"{workdir}/empty", f"{workdir}/out").count() == 0
    assert file_jobs.sorted_key_count(spark, f"{workdir}/empty", f"{workdir}/out2", n=4).count() == 0
