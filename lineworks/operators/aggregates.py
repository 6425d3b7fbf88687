"""Counting, summing and folding operators.

All of them are built-in aggregates, so Spark plans a partial aggregate before
the shuffle (the combiner of a map/reduce job) and a final one after it.  A
hot key therefore costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import spaced_pieces, tokens


def tokenize(df: DataFrame, col: str, how: str = "whitespace", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``col``: ``keep`` columns plus ``word``.

    ``how`` is ``"whitespace"`` (runs of ASCII whitespace) or ``"comma"``
    (every comma).  A NULL value has no tokens.
    """
    if how == "whitespace":
        pieces = df.select(*keep, F.posexplode(spaced_pieces(col)).alias("_pos", "word"))
        return pieces.where((F.col("_pos") == 0) | (F.col("word") != "")).select(*keep, "word")
    return df.select(*keep, F.explode(tokens(col, how)).alias("word"))


def count_tokens(df: DataFrame, col: str = "value", how: str = "whitespace", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, cnt)``: occurrences of each token, optionally per group."""
    return tokenize(df, col, how, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, cnt)`` over whitespace-separated tokens."""
    return count_tokens(lines, col, "whitespace")


def field_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, cnt)`` over comma-separated tokens."""
    return count_tokens(lines, col, "comma")


def sum_by_key(kv: DataFrame, key: str = "key", value: str = "value", with_count: bool = False) -> DataFrame:
    """``(key, total[, n_values])``: 64-bit sum of an integer column per key."""
    aggs = [F.sum(F.col(value).cast("long")).alias("total")]
    if with_count:
        aggs.append(F.count(F.col(value)).alias("n_values"))
    return kv.groupBy(key).agg(*aggs)


def xor_fold(df: DataFrame, col: str, by: Sequence[str] = (), alias: str = "xor_value") -> DataFrame:
    """Exclusive-or of all non-NULL values of ``col`` (0 when there are none).

    When exactly one value occurs an odd number of times, that is the result,
    because every value occurring an even number of times cancels out.
    """
    folded = F.coalesce(F.bit_xor(col), F.lit(0).cast(df.schema[col].dataType)).alias(alias)
    if by:
        return df.groupBy(*by).agg(folded)
    return df.agg(folded)


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., col, cnt)`` for the non-NULL values of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("cnt"))


def odd_occurrences(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., col, cnt)`` for every value occurring an odd number of times."""
    return value_counts(df, col, by).where(F.col("cnt") % 2 == 1)
