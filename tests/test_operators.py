"""Operator-level cases: splitting, parsing, folding, ranges and routing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lineworks.functions.codecs import UnknownCodecError, codec_extension, resolve_codec
from lineworks.functions.text import first_code_point, split_lines
from lineworks.operators import aggregates as A
from lineworks.operators import layout as O
from lineworks.plans import keyvalues
from lineworks.sources import records as R


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def counts(df):
    return {r.word: r.cnt for r in df.collect()}


def test_whitespace_tokens(spark):
    lines = ["a b a", " a", "b  ", "", "   ", "A\ta,", "a b", "a\x0bb"]
    assert counts(A.word_count(lines_df(spark, lines))) == {"": 2, "A": 1, "a": 4, "a,": 1, "a b": 1, "b": 3}


def test_comma_tokens(spark):
    lines = ["a,b,a", ",a", "a,,b", "b,,", ",,,", "", "a, b"]
    assert counts(A.field_count(lines_df(spark, lines))) == {"": 3, " b": 1, "a": 5, "b": 3}


def test_null_text_has_no_tokens_or_lines(spark):
    df = spark.createDataFrame([(None,), ("x",)], "value string")
    assert counts(A.word_count(df)) == {"x": 1}
    assert df.select(F.explode(split_lines("value"))).count() == 1


def test_line_splitting(spark):
    texts = ["a\nb", "a\r\nb\r", "\n", "", "a\n\n", "\r\r", "x\ry"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b"], ["a", "b"], [""], [], ["a", ""], ["", ""], ["x", "y"]]


def test_key_value_split_and_strict_parse(spark):
    lines = ["b\t2", "a\t1", "a\t+5", "a\t-2", "B\t007", "\t3", "m\t2147483647", "m\t1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, line string")
    totals = {r.key: r.total for r in keyvalues.valid_totals_of(df.withColumn("path", F.lit("/p"))).collect()}
    assert totals == {"": 3, "B": 7, "a": 4, "b": 2, "m": 2147483648}
    bad = ["a", "a\t", "a\t 5", "a\t5.0", "a\t1\t2", "a\t2147483648", "", "a\t١", "a\t1e3"]
    df = spark.createDataFrame([("/p", i, v) for i, v in enumerate(bad)], "path string, line_no long, line string")
    reasons = [r.reason for r in keyvalues.quarantine_of(df).orderBy("line_no").collect()]
    assert reasons == ["no_separator", "empty", "not_integer", "not_integer", "not_integer",
                       "overflow", "no_separator", "not_integer", "not_integer"]
    with pytest.raises(Exception):
        keyvalues.sum_key_value_lines(spark.createDataFrame([("a\t 5",)], "line string")).collect()


def test_key_values_keep_further_tabs(spark):
    df = spark.createDataFrame([("/p", 0, "k\tv\tw"), ("/p", 1, "nokey"), ("/p", 1, "nokey")], "path string, line_no long, line string")
    rows = sorted((r.key, r.value) for r in keyvalues.read_key_values_of(df).collect())
    assert rows == [("k", "v\tw"), ("nokey", "")]


@pytest.mark.parametrize(
    "values,xor,odd",
    [
        ([1, 1, 2, 3, 2, 3, 2, 3, 2, 3, 10], 10, {10: 1}),
        ([1, 2], 3, {1: 1, 2: 1}),
        ([4, 4], 0, {}),
        ([0, 4, 4], 0, {0: 1}),
        ([], 0, {}),
        ([None, 7, None], 7, {7: 1}),
    ],
)
def test_xor_fold_and_odd_occurrences(spark, values, xor, odd):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    assert A.xor_fold(df, "n").first()["xor_value"] == xor
    assert {r.n: r.cnt for r in A.odd_occurrences(df, "n").collect()} == odd


def test_range_bucket_and_sorting(spark):
    keys = ["", "10", "9", "B", "a", "b", "é", "～", "\U0001F600"]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "key string")
    got = [(r.key, r.range_id) for r in O.range_bucket(df, "key", ["B", "b"]).orderBy("key").collect()]
    assert got == list(zip(keys, [0, 0, 0, 1, 1, 2, 2, 2, 2]))
    one = O.range_bucket(df, "key", []).select("range_id").distinct().collect()
    assert [r.range_id for r in one] == [0]


def test_exact_boundaries_brute_force(spark):
    keys = [f"k{i:03d}" for i in range(37)] * 2 + ["", "Z"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    distinct = sorted(set(keys), key=lambda s: s.encode())
    for n in [1, 2, 5, 10, 50]:
        want = sorted({distinct[len(distinct) * i // n] for i in range(1, n)}, key=lambda s: s.encode())
        got = [r.lower_bound for r in O.exact_boundaries(df, "key", n).orderBy("range_id").collect()]
        assert got == want
    empty = spark.createDataFrame([], "key string")
    assert O.exact_boundaries(empty, "key", 4).count() == 0


def test_sampled_boundaries_are_repeatable_and_balanced(spark):
    df = spark.range(20000).select(F.format_string("key%06d", "id").alias("key"))
    a = [r.lower_bound for r in O.sampled_boundaries(df, "key", 8, 0.5, 1000).orderBy("range_id").collect()]
    b = [r.lower_bound for r in O.sampled_boundaries(df, "key", 8, 0.5, 1000).orderBy("range_id").collect()]
    assert a == b and len(a) == 7 and a == sorted(a)
    bucketed = O.range_bucket(df, "key", a).groupBy("range_id").count().collect()
    for r in bucketed:
        assert 0.5 / 8 <= r["count"] / 20000 <= 2 / 8


def test_first_code_point(spark):
    df = spark.createDataFrame([("\U0001F600x",), ("",)], "s string")
    assert [r[0] for r in df.select(first_code_point("s")).collect()] == ["\U0001F600", ""]


@pytest.mark.parametrize(
    "name,codec",
    [(None, "deflate"), ("default", "deflate"), ("DefaultCodec", "deflate"), ("GZIP", "gzip"),
     ("org.apache.hadoop.io.compress.GzipCodec", "gzip"), ("bzip", "bzip2"), ("BZip2Codec", "bzip2"),
     ("lz4", "lz4"), ("x.y.Lz4Codec", "lz4"), ("Snappy", "snappy")],
)
def test_codec_names(name, codec):
    assert resolve_codec(name) == codec
    assert codec_extension(codec).startswith(".")


@pytest.mark.parametrize("name", ["", " gzip", "zstd", "lzo", "gzip."])
def test_unknown_codecs(name):
    with pytest.raises(UnknownCodecError):
        resolve_codec(name)


def test_replayed_rows_law(spark, odd):
    lines = keyvalues.kv_lines(spark, odd)
    replays = keyvalues.replayed_rows_of(lines).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert lines.count() - replays == R.distinct_lines(lines).count()


def test_frequent_value_bounds_over_many_tasks(spark):
    from lineworks.operators.sketches import approx_frequent, frequent_values

    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)] + [(f"rare{i}",) for i in range(1000)]
    df = spark.createDataFrame(rows, "v string").repartition(8)
    truth = {}
    for (v,) in rows:
        truth[v] = truth.get(v, 0) + 1
    n = len(rows)
    got = {r.value: r.est for r in frequent_values(df, "v", 100, 0.01).collect()}
    for v, e in got.items():
        assert abs(truth[v] - e) <= 0.01 * n
    for v, t in truth.items():
        if t > 0.01 * n:
            assert v in got
    shares = {r.value: r.est_share for r in approx_frequent(df, "v", 0.05, 0.01).collect()}
    assert set(shares) == {"hot"} and abs(shares["hot"] - 0.3) <= 0.01


def test_random_lines_tokenise_like_the_plain_python(spark):
    import random

    from tests import plain_python_landing as plain

    rng = random.Random(7)
    alphabet = ["a", "b", "Z", " ", "  ", "\t", "\x0b", "\x0c", ",", ",,", "\xa0", "é", "\U0001F600", "\r", "\n", "\r\n", ""]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(5)
    lines = df.select("i", F.posexplode(split_lines("text")).alias("n", "value"))
    got_lines = {(r.i, r.n): r.value for r in lines.collect()}
    want_lines = {(i, n): v for i, t in enumerate(texts) for n, v in enumerate(plain.lines_of(t))}
    assert got_lines == want_lines
    for how in ["whitespace", "comma"]:
        toks = A.tokenize(lines, "value", how, keep=["i", "n"]).collect()
        got = sorted((r.i, r.n, r.word) for r in toks)
        want = sorted((i, n, w) for (i, n), v in want_lines.items() for w in plain.tokens_of(v, how))
        assert got == want


def test_comma_tokens_of_the_key_only(spark):
    lines = ["b,a\tx,y", "a,c", "\tz", "c,,\t1"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    assert counts(keyvalues.key_token_count(df)) == {"": 1, "a": 2, "b": 1, "c": 2}
