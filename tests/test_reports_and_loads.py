"""Hand-worked results of run checks, landing reports and the orders table."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

from lineworks.plans import landing, landing_reports, orders_table, run_checks

LINES = "path string, line_no long, line string"


def test_sorted_output_check_compares_across_files_and_blocks(spark, monkeypatch):
    rows = [("/counts/r1/a", 0, "a\t1"), ("/counts/r1/a", 5, "b\t1"), ("/counts/r1/a", 5, "b\t1"), ("/counts/r1/a", 6, "b\t2"), ("/counts/r1/b", 0, "b"), ("/counts/r1/b", 1, "a\t1"), ("/counts/r2/a", 0, "A\t1"), ("/other/x", 0, "z")]
    for size in (1, 6, 1_000_000):
        monkeypatch.setattr(run_checks, "BLOCK_LINES", size)
        got = {tuple(r) for r in run_checks.sorted_output_check_of(spark.createDataFrame(rows, LINES)).collect()}
        assert got == {("/counts/r1/a", 3, "a", "b", 0, 1), ("/counts/r1/b", 2, "b", "a", 1, 1), ("/counts/r2/a", 1, "A", "A", 0, 0)}


def test_run_totals_are_compared_with_the_run_before(spark):
    rows = [("/counts/r1/a", 0, "same\t1"), ("/counts/r1/a", 1, "gone\t2"), ("/counts/r1/a", 2, "more\t3"), ("/counts/r3/a", 0, "same\t1"), ("/counts/r3/a", 1, "more\t3"), ("/counts/r3/a", 2, "more\t+1"), ("/counts/r3/a", 2, "more\t+1"), ("/counts/r3/a", 3, "new\t0"), ("/counts/r4/a", 0, "new\tx")]
    got = {tuple(r) for r in run_checks.run_totals_comparison_of(spark.createDataFrame(rows, LINES)).collect()}
    removed = {("r4", "r3", k, n, None, "removed") for k, n in (("same", 1), ("more", 4), ("new", 0))}
    assert got == removed | {("r3", "r1", "gone", 2, None, "removed"), ("r3", "r1", "more", 3, 4, "changed"), ("r3", "r1", "new", None, 0, "added")}


def test_folder_usage_counts_a_file_in_every_folder_above(spark):
    rows = [(1, "/landing/e/d/a", datetime(2026, 1, 1), b"12345", 3, 2), (2, "/landing/e/d/a", datetime(2026, 1, 2), b"123", 2, 2), (3, "/landing/e/.b", datetime(2026, 1, 1), b"", 3, 2), (4, "/landing/c", datetime(2026, 1, 1), b"1", 1, 0), (5, "/else/c", datetime(2026, 1, 1), b"1", 1, 1)]
    files = spark.createDataFrame([(*r[:3], bytearray(r[3]), *r[4:]) for r in rows], "file_id long, path string, modified_at timestamp, content binary, replication int, block_size long")
    got = {tuple(r) for r in landing_reports.folder_usage_of(files).collect()}
    assert got == {("/landing", 3, 4, 7, 2), ("/landing/e", 2, 3, 6, 2), ("/landing/e/d", 1, 3, 6, 2)}


def test_file_keywords_equal_plain_python(spark, odd):
    counts = landing.word_count_by_file(spark, odd).collect()
    n_files, files = Counter(r.word for r in counts), defaultdict(list)
    total = len({r.path for r in counts})
    for r in counts:
        files[r.path].append((-round(r.cnt * math.log(total / n_files[r.word]), 6), r.word.encode()))
    want = {(path, i + 1, word.decode(), -score) for path, words in files.items() for i, (score, word) in enumerate(sorted(words)[:10])}
    got = {(r.path, r.rank, r.word, r.score) for r in landing_reports.file_keywords_job(spark, odd).collect()}
    assert {x[:3] for x in got} == {x[:3] for x in want} and len(got) == len(want)
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(sorted(got), sorted(want)))


def test_orders_are_loaded_once_and_other_lines_set_aside(spark, workdir):
    good = ["1,2026-01-02,,+3,1.50", "1,2026-01-02,,3,1.5", "+1,2026-01-02,,3,1.50", "2,2024-02-29, É ,-1,7", "2,2024-02-29, É ,-1,7"]
    bad = ["3,2026-02-30,x,1,1", "3,0000-01-01,x,1,1", "3,2026-01-01,x,2147483648,1", "3,2026-01-01,x,1,12345678901", "3,2026-01-01,x,1", "3,2026-01-01,x,1,1,y", "", "9223372036854775808,2026-01-01,x,1,1"]
    bad.append(good.pop(1))
    rows = [("/exports/a.csv", i, line) for i, line in enumerate([orders_table.HEADER, *good, *bad])] + [("/exports/a.ctr", 0, "CTL")]
    for _ in range(2):
        got = sorted(tuple(r) for r in orders_table.load_orders(spark.createDataFrame(rows, LINES), f"{workdir}/o").collect())
        assert got == [(1, date(2026, 1, 2), "", 3, Decimal("1.50")), (2, date(2024, 2, 29), " É ", -1, Decimal("7.00"))]
        assert sorted(r.line for r in spark.read.parquet(f"{workdir}/o/quarantine").collect()) == sorted(bad)
