"""Delimited order exports as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.numbers import SIGNED_DIGITS, strict_int
from lineworks.functions.text import comma_tokens
from lineworks.plans.exports import EXPORTS, csv_lines
from lineworks.session import scratch_path
from lineworks.sources import records as R

HEADER = "order_id,order_date,product,qty,unit_price"
ORDERS = "order_id long, product string, qty int, unit_price decimal(12,2), order_date date"


def _matching(value: Column, pattern: str, kind: str) -> Column:
    return F.when(value.rlike(pattern), value.try_cast(kind))


def load_orders(lines: DataFrame, output: str, folder: str = EXPORTS) -> DataFrame:
    """Write order lines to ``output/orders``, partitioned by date, and the rest to ``output/quarantine``.

    Returns the orders as read back.  A line is an order if it has five fields:
    a 64-bit number, a date, a product (any text), a 32-bit quantity and a price
    of up to ten digits, with two decimals or none.  Equal orders are written
    once.  An earlier output is replaced, so loading again changes nothing.
    """
    fields = comma_tokens("line")
    order_id, order_date, product, qty, price = (F.get(fields, i) for i in range(5))
    date = _matching(order_date, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date")
    typed = R.export_lines(lines, folder).where(F.col("line") != HEADER).select(
        "path", "line_no", "line", (F.size(fields) == 5).alias("is_whole"),
        _matching(order_id, SIGNED_DIGITS, "long").alias("order_id"),
        F.when(F.year(date) >= 1, date).alias("order_date"),
        product.alias("product"),
        strict_int(qty).alias("qty"),
        _matching(price, r"\A[0-9]{1,10}(\.[0-9]{2})?\z", "decimal(12,2)").alias("unit_price"),
    )
    names = [c.split()[0] for c in ORDERS.split(", ")]
    valid = F.col("is_whole")
    for name in names:
        valid = valid & F.col(name).isNotNull()
    typed.where(~valid).select("path", "line_no", "line").write.mode("overwrite").parquet(f"{output}/quarantine")
    # Rows of a date go to few files; adaptive execution splits a date that has very many.
    orders = typed.where(valid).select(*names).distinct().hint("rebalance", "order_date")
    orders.write.mode("overwrite").partitionBy("order_date").parquet(f"{output}/orders")
    stored = lines.sparkSession.read.schema(ORDERS).parquet(f"{output}/orders")
    return stored.select("order_id", "order_date", "product", "qty", "unit_price")


def load_orders_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export lines loaded into a typed table, each order once."""
    return load_orders(csv_lines(spark, data_dir), scratch_path(spark, "orders-table"))


LOAD_ORDERS_SQL = r"""
WITH lines AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM csv_lines
  WHERE starts_with(path, '/exports/') AND NOT ends_with(path, '.ctr') AND line <> 'order_id,order_date,product,qty,unit_price'
)
SELECT DISTINCT try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS DATE) AS order_date, f[3] AS product,
  try_cast(f[4] AS INTEGER) AS qty, try_cast(f[5] AS DECIMAL(12, 2)) AS unit_price
FROM lines
WHERE len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(f[2] AS DATE) >= DATE '0001-01-01'
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[0-9]{1,10}(\.[0-9]{2})?')
"""
