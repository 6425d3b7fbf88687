"""Key/value and delimited line records.

Line tables hold one row per delivered line: ``(path, line_no, line)``.  A
delivery may be replayed, so a ``(path, line_no)`` pair can appear more than
once; such rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions import paths as P
from lineworks.functions.text import comma_tokens, first_code_point, text_after, text_before


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``: replayed deliveries count once.

    Rows sharing ``(path, line_no)`` are copies of one delivery, so a
    whole-row ``distinct`` removes exactly the replays.  It plans as a hash
    aggregate with a partial step before the shuffle, so a replayed line
    crosses the network at most once per task; deduplicating on the two key
    columns alone would keep the line in a ``first`` buffer, which forces a
    sort-based aggregate.
    """
    return lines.distinct()


def split_key_value(df: DataFrame, line: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``key`` (text before the first separator, or the whole line) and
    ``value`` (text after it, further separators kept; '' when there is none)."""
    return df.withColumn("key", text_before(line, sep)).withColumn("value", text_after(line, sep))


def key_values(kv_lines: DataFrame, folder: str | None = None) -> DataFrame:
    """``(path, line_no, line, key, value)`` for the distinct lines, optionally
    restricted to paths below ``folder``."""
    if folder is not None:
        kv_lines = kv_lines.where(P.under_folder("path", folder))
    return split_key_value(distinct_lines(kv_lines))


def not_control_file(path: str = "path", suffix: str = ".ctr") -> F.Column:
    """True for paths that do not end with the (case-sensitive) control suffix."""
    return ~F.col(path).endswith(suffix)


def export_lines(csv_lines: DataFrame, folder: str = "/exports/", skip_suffix: str | None = ".ctr") -> DataFrame:
    """Delimited export lines below ``folder``, control files skipped."""
    out = csv_lines.where(P.under_folder("path", folder))
    if skip_suffix:
        out = out.where(not_control_file("path", skip_suffix))
    return out


def key_by_field(df: DataFrame, line: str = "line", index: int = 2, strict: bool = False) -> DataFrame:
    """Add ``key`` = the zero-based comma field ``index`` of the line.

    Fields are cut at every comma with trailing empty fields dropped; quotes
    mean nothing.  A line without that field gets a NULL key, or with
    ``strict`` fails the query when the row is evaluated.
    """
    field = F.get(comma_tokens(line), index)
    if strict:
        field = F.coalesce(field, F.raise_error(F.concat(F.lit(f"no field {index} in line: "), F.col(line))))
    return df.withColumn("key", field)


def parse_counts(kv: DataFrame, value: str = "value", strict: bool = True) -> DataFrame:
    """Replace ``value`` by its strict 32-bit integer.

    Valid: an optional sign and ASCII digits within the 32-bit range.  With
    ``strict`` an invalid value fails the query; otherwise it becomes NULL.
    """
    from lineworks.functions.numbers import strict_int

    n = strict_int(value)
    if strict:
        n = F.coalesce(n, F.raise_error(F.concat(F.lit("not a strict 32-bit integer: "), F.col(value))))
    return kv.withColumn(value, n)


def add_route(df: DataFrame, key: str = "key") -> DataFrame:
    """Add ``route``: the key's first code point ('' for an empty key)."""
    return df.withColumn("route", first_code_point(key))
