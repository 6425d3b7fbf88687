"""Reading the stored input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Column pruning and filters reach the Parquet scan because every job
selects what it needs before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineworks.sources.spread import spread

__all__ = ["table", "spread"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
