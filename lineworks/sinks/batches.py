"""Results that grow batch by batch, each batch in a Parquet folder of its own.

A batch that runs again overwrites its folder, so nothing is counted twice.
What holds after all batches is an aggregation over them: the sum of their
changes, or the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineworks import session as S


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    """Write the rows of one batch, in place of what an earlier run of it wrote."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all batches and their ``batch``; no rows if there is no batch yet."""
    schema = f"{schema}, batch long"
    if not S.path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
