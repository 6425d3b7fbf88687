"""Fetching some rows of a large table without shuffling all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of hashed keys; it takes 4 MB whatever the number of keys.
BITS = 1 << 25


def _by_map(rows: DataFrame, key: Column, asked: DataFrame, how: str) -> DataFrame:
    """Join rows to a map that has a bit for each hashed key of the one column of ``asked``."""

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(BITS))

    own = place(F.col(f"`{asked.columns[0]}`"))
    maps = asked.groupBy(F.bitmap_bucket_number(own).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("bits"))
    here = place(key)
    bit = F.bitmap_bit_position(here)
    byte = F.conv(F.hex(F.substring(maps["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = (F.bitmap_bucket_number(here) == maps["bucket"]) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), held, how)


def likely_asked(rows: DataFrame, key: str | Column, asked: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``asked``, and a few others.

    A bit stands for each hashed key, so rows go during the scan and no asked
    row is lost, a null key included.  The more of a very large table is asked
    for, the more other rows stay; an exact join must follow.  The key must
    have the type of that column.
    """
    return _by_map(rows, rows[key] if isinstance(key, str) else key, asked, "left_semi")


def surely_not_asked(rows: DataFrame, key: str | Column, asked: DataFrame) -> DataFrame:
    """The rows that ``likely_asked`` leaves out."""
    return _by_map(rows, rows[key] if isinstance(key, str) else key, asked, "left_anti")
