"""Jobs whose cost per task or per micro-batch must not grow with the input."""

from __future__ import annotations

import gzip
import os
import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from lineworks.functions import content as C
from lineworks.plans import run_checks
from lineworks.sinks import text as T
from lineworks.sources.numbered_lines import numbered_lines
from lineworks.streaming import jobs as SJ


def in_files(df, path: str, n: int) -> str:
    df.repartition(n).write.parquet(path)
    return path


def batches(folder: str) -> int:
    return sum(name.startswith("batch=") for name in os.listdir(folder))


def test_small_files_of_lines_share_a_micro_batch(spark, workdir):
    rows = [("/counts/r/a", i, f"k{i % 3}\t{i}") for i in range(30)] + [("/counts/r/a", 30, "k\tx")]
    source = in_files(spark.createDataFrame(rows * 2, "path string, line_no long, line string"), f"{workdir}/lines", 4)
    got = {tuple(r) for r in SJ.streaming_sum_by_key_into(spark, source, f"{workdir}/sums").collect()}
    assert got == {(f"k{k}", sum(range(k, 30, 3)), 10) for k in range(3)}
    assert spark.read.parquet(f"{workdir}/sums/quarantine").count() == 1
    assert batches(f"{workdir}/sums/totals") == 1
    assert spark.conf.get(SJ.STATE_STORE, None) is None


def test_small_files_of_integers_share_a_micro_batch(spark, workdir):
    source = in_files(spark.createDataFrame([(1, 5)] * 3 + [(1, 6)] * 2 + [(2, 5)], "set_id long, n int"), f"{workdir}/sets", 4)
    got = {tuple(r) for r in SJ.streaming_odd_occurrences_into(spark, source, f"{workdir}/odd").collect()}
    assert got == {(1, 5, 3), (2, 5, 1)}
    assert batches(f"{workdir}/odd/pairs") == 1


def test_small_listings_share_a_micro_batch(spark, workdir):
    rows = [(i, f"/landing/e/{i % 4}", datetime(2026, 1, 1 + i), bytearray(f"w{i} x".encode())) for i in range(8)]
    source = in_files(spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp, content binary"), f"{workdir}/files", 4)
    got = {tuple(r) for r in SJ.streaming_word_count_into(spark, source, f"{workdir}/words").collect()}
    assert got == {("x", 4)} | {(f"w{i}", 1) for i in range(4, 8)}
    assert batches(f"{workdir}/words/state/totals") == 1


def test_sorted_check_holds_no_table_of_lines(spark):
    lines = spark.createDataFrame([("/counts/r/a", 0, "a\t1")], "path string, line_no long, line string")
    plan = run_checks.sorted_output_check_of(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*line_no", plan)


def test_lines_of_a_block_are_not_gathered(spark, workdir):
    with open(f"{workdir}/a.txt", "w") as file:
        file.write("one\ntwo\n")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        lines = numbered_lines(spark, workdir)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {(r.line_no, r.offset, r.value) for r in lines.collect()} == {(0, 0, "one"), (1, 4, "two")}
    finally:
        spark.conf.set(limit, before)


def test_several_tasks_write_one_sorted_file(spark, workdir):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        words = spark.range(500).select(F.concat(F.lit("w"), "id").alias("word"))
        for _ in range(2):
            T.write_sorted_file(words, f"{workdir}/out", "word", F.spark_partition_id())
    finally:
        spark.conf.unset(merging)
    names = [name for name in os.listdir(f"{workdir}/out") if not name.startswith(".")]
    assert sorted(names) == ["_SUCCESS", "part-00000.txt"]
    with open(f"{workdir}/out/part-00000.txt") as file:
        rows = [line.rstrip("\n").split("\t") for line in file]
    assert [word for word, _ in rows] == sorted(f"w{i}" for i in range(500))
    assert len({task for _, task in rows}) > 1


def test_results_of_many_files_go_back_in_pieces():
    texts = [b"x\n" * 1_000_000, None, b"", b"y\r\n" * 1_000_000, b"z"] * 3
    packed = pa.array([None if x is None else gzip.compress(x, 1) for x in texts], pa.binary())
    pieces = list(C._inflate.func(iter([(pa.array(["gzip"] * len(texts)), packed)])))
    assert [x for piece in pieces for x in piece.to_pylist()] == texts
    assert max(piece.nbytes for piece in pieces) < 2 * C.PIECE_BYTES
    starts = list(C.line_offsets.func(iter([pa.array(texts, pa.binary())])))
    assert len(starts) > 1
    assert [None if x is None else len(x) for piece in starts for x in piece.to_pylist()] == [1_000_000, None, 0, 1_000_000, 1] * 3
