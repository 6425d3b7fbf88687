"""Spreading rows of a narrow scan over all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting: how many partitions rows are dealt to before decoding and tokenising.
SPREAD_CONF = "spark.lineworks.spreadPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin to the partitions that the session asks for, if it does.

    Off by default, as a scan of a large table has tasks enough.  It serves
    small tables stored as one Parquet row group, which a single task reads.
    """
    partitions = df.sparkSession.conf.get(SPREAD_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
