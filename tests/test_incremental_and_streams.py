"""Incremental and streaming jobs end where the one-shot batch jobs are."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lineworks.plans import integers, keyvalues, landing
from lineworks.plans.incremental import count_batch, count_up_to, monthly_cuts, word_totals
from lineworks.sinks.batches import write_batch
from lineworks.streaming import jobs as SJ


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_incremental_equals_one_shot_whatever_the_cuts(spark, sf001, workdir):
    files = landing.listing(spark, sf001)
    one_shot = as_dict(landing.landing_word_count(spark, sf001), "word", "cnt")
    for i, cuts in enumerate([monthly_cuts(files), [datetime(2027, 1, 1)], [datetime(2026, 2, 15), datetime(2027, 1, 1)]]):
        assert as_dict(count_up_to(files, cuts, f"{workdir}/store{i}"), "word", "cnt") == one_shot


def test_incremental_rerun_counts_nothing_twice(spark, sf001, workdir):
    files = landing.listing(spark, sf001)
    cuts = monthly_cuts(files)
    store = f"{workdir}/store"
    first = as_dict(count_up_to(files, cuts[:2], store), "word", "cnt")
    # a stop after two batches, then the whole run again from the start
    again = as_dict(count_up_to(files, cuts, store), "word", "cnt")
    assert again == as_dict(landing.landing_word_count(spark, sf001), "word", "cnt")
    assert first != again or len(cuts) <= 2


def test_streaming_word_count_restarts_without_double_counting(spark, sf001, workdir):
    source = f"{sf001}/text_files.parquet"
    first = as_dict(SJ.streaming_word_count_into(spark, source, f"{workdir}/s"), "word", "cnt")
    second = as_dict(SJ.streaming_word_count_into(spark, source, f"{workdir}/s"), "word", "cnt")
    batch = as_dict(landing.landing_word_count(spark, sf001), "word", "cnt")
    assert first == batch and second == batch


def test_streaming_manifest_equals_batch_manifest(spark, sf001, workdir):
    got = {r.path: (r.file_id, r.n_lines, r.n_bytes) for r in SJ.streaming_file_manifest_into(
        spark, f"{sf001}/text_files.parquet", f"{workdir}/m").collect()}
    want = {r.path: (r.file_id, r.n_lines, r.n_bytes) for r in landing.file_manifest(spark, sf001).collect()}
    assert got == want


def test_streaming_odd_occurrences_and_sums(spark, odd, workdir):
    got = {(r.set_id, r.n): r.cnt for r in SJ.streaming_odd_occurrences_into(
        spark, f"{odd}/int_sets.parquet", f"{workdir}/o").collect()}
    want = {(r.set_id, r.n): r.cnt for r in integers.odd_occurrences(spark, odd).collect()}
    assert got == want
    sums = {r.key: (r.total, r.n_values) for r in SJ.streaming_sum_by_key_into(
        spark, f"{odd}/kv_lines.parquet", f"{workdir}/k").collect()}
    batch = {r.key: (r.total, r.n_values) for r in keyvalues.valid_totals_of(keyvalues.kv_lines(spark, odd)).collect()}
    assert sums == batch


def test_approximations_within_bounds(spark, sf001):
    exact_hot = {r.key: r.share for r in keyvalues.hot_keys_of(keyvalues.kv_lines(spark, sf001), 0.009).collect()}
    est = as_dict(keyvalues.approx_hot_keys(spark, sf001), "key", "est_share")
    for k, s in exact_hot.items():
        if s >= 0.01:
            assert k in est
    for k, s in est.items():
        assert abs(s - exact_hot.get(k, 0.0)) <= 0.001
    counts = as_dict(landing.landing_word_count(spark, sf001), "word", "cnt")
    n = sum(counts.values())
    top = as_dict(landing.approx_top_words(spark, sf001), "word", "est_cnt")
    assert len(top) == 100
    c = sorted(counts.values(), reverse=True)[99]
    for w, e in top.items():
        assert abs(e - counts[w]) <= 0.001 * n and counts[w] >= c - 0.002 * n
    for w, k in counts.items():
        if k > c + 0.002 * n:
            assert w in top
    lines = landing.read_lines(spark, sf001).withColumn("region", F.regexp_extract("path", "^/landing/([^/]*)/", 1))
    from lineworks.operators import aggregates as A

    exact = as_dict(A.tokenize(lines, "value", keep=["region"]).groupBy("region").agg(
        F.count_distinct("word").alias("n")), "region", "n")
    approx = as_dict(landing.approx_distinct_words(spark, sf001), "region", "est_distinct")
    assert set(exact) == set(approx)
    for r, k in exact.items():
        assert abs(approx[r] - k) <= 0.05 * k


def test_version_upserts_are_idempotent_and_ignore_older_versions(spark, sf001, workdir):
    files = landing.listing(spark, sf001)
    store = f"{workdir}/versions"
    newest = files.where(F.col("modified_at") >= F.lit(datetime(2026, 3, 1)))
    older = files.where(F.col("modified_at") < F.lit(datetime(2026, 3, 1)))
    landing.upsert_versions(newest, store, 0)
    before = {r.path: r.file_id for r in landing.upsert_versions(newest, store, 1).collect()}
    after = {r.path: r for r in landing.upsert_versions(older, store, 2).collect()}
    for path, fid in before.items():
        assert after[path].file_id == fid
    one_shot = {r.path: (r.file_id, r.n_versions, r.previous_file_id) for r in landing.latest_versions_of(files).collect()}
    assert {p: (r.file_id, r.n_versions, r.previous_file_id) for p, r in after.items()} == one_shot


def test_streaming_routes_restart_exactly_once(spark, odd, workdir):
    root = f"{workdir}/routes"
    first = SJ.streaming_route_records_into(spark, f"{odd}/csv_lines.parquet", root).count()
    second = SJ.streaming_route_records_into(spark, f"{odd}/csv_lines.parquet", root).count()
    assert first == second > 0


def test_batch_stopped_half_way_is_done_again(spark, sf001, workdir):
    files = landing.listing(spark, sf001)
    cuts = monthly_cuts(files)
    store = f"{workdir}/crash"
    before = as_dict(count_up_to(files, cuts[:2], store), "word", "cnt")
    # a stopped run that took all files and wrote some words, but no totals
    write_batch(files.select("path", "file_id", "modified_at"), f"{store}/files", 2)
    write_batch(spark.createDataFrame([(1, "never-counted", 999)], "file_id long, word string, cnt long"), f"{store}/words", 2)
    assert as_dict(word_totals(spark, store), "word", "cnt") == before
    final = as_dict(count_up_to(files, cuts, store), "word", "cnt")
    assert final == as_dict(landing.landing_word_count(spark, sf001), "word", "cnt")


def test_batch_run_twice_counts_once(spark, workdir):
    def listing(*rows):
        return spark.createDataFrame([(i, f"/landing/e/{n}", datetime(2026, 1, day), bytearray(text)) for i, n, day, text in rows], "file_id long, path string, modified_at timestamp, content binary")

    store = f"{workdir}/twice"
    count_batch(listing((1, "a", 5, b"x x"), (2, "b", 5, b"y")), store, 0)
    for _ in range(2):
        # a newer version of one file, an older one of the other
        count_batch(listing((3, "a", 6, b"x z"), (4, "b", 4, b"w")), store, 1)
        assert as_dict(word_totals(spark, store), "word", "cnt") == {"x": 1, "y": 1, "z": 1}


def test_stream_quarantine_and_manifest_restart(spark, odd, workdir):
    root = f"{workdir}/sums"
    SJ.streaming_sum_by_key_into(spark, f"{odd}/kv_lines.parquet", root)
    quarantined = {(r.path, r.line_no): r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    batch = {(r.path, r.line_no): r.reason for r in keyvalues.kv_parse_quarantine(spark, odd).collect()}
    assert quarantined == batch
    source = f"{odd}/text_files.parquet"
    first = {r.path: r.n_lines for r in SJ.streaming_file_manifest_into(spark, source, f"{workdir}/m").collect()}
    again = {r.path: r.n_lines for r in SJ.streaming_file_manifest_into(spark, source, f"{workdir}/m").collect()}
    assert first == again and first
