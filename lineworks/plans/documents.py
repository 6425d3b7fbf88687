"""Token counts over the text column of a document table.

A document's text is cut into lines first (LF, CRLF or lone CR), because
the unit of tokenisation is a line: a line break never joins two tokens, and
an empty line contributes one empty token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import split_lines
from lineworks.operators import aggregates as A
from lineworks.operators import layout as O
from lineworks.plans.tables import spread, table


def document_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(value)``: one row per line of every non-NULL text."""
    return spread(docs.select(text)).select(F.explode(split_lines(text)).alias("value"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` over whitespace tokens of every document line."""
    return A.word_count(document_lines(table(spark, data_dir, "documents").select("text")))


def document_comma_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)`` over comma tokens of every document line."""
    return A.field_count(document_lines(table(spark, data_dir, "documents").select("text")))


def customer_name_range_boundaries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Equal-count split points over the distinct customer names (5 ranges)."""
    names = table(spark, data_dir, "customer").select(F.col("c_name").alias("key"))
    return O.exact_boundaries(names, "key", n)


# DuckDB statements of the same results, used to test the queries above.
_DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT unnest(CASE WHEN text = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line
  FROM documents WHERE text IS NOT NULL
)"""

DOCUMENT_WORD_COUNT_SQL = _DOCUMENT_LINES_SQL + r""", toks AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word
  FROM lines
)
SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word
"""

DOCUMENT_COMMA_TOKEN_COUNT_SQL = _DOCUMENT_LINES_SQL + r""", toks AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS word
  FROM lines
)
SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word
"""

CUSTOMER_NAME_BOUNDARIES_SQL = r"""
WITH d AS (SELECT DISTINCT c_name AS k FROM customer WHERE c_name IS NOT NULL),
r AS (SELECT k, row_number() OVER (ORDER BY k) - 1 AS pos, count(*) OVER () AS m FROM d),
picked AS (SELECT DISTINCT k FROM r, range(1, 5) t(i) WHERE r.pos = (r.m * i) // 5)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS range_id, k AS lower_bound FROM picked
"""
