"""Distributed union-find over pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.session import materialize


def _stars_of_larger(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _stars_of_smaller(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of comparable ids.  Returns ``node, root``: a
    row for every node that has a link and isn't itself the smallest of its
    component.  Links of a node to itself, nulls and repeated links change
    nothing.

    Alternates the large-star and small-star steps, so that a long chain
    shortens by a constant factor a round and a node with very many links
    only ever meets one aggregated row.  Each round is stored in the shared
    scratch folder, which keeps plans short and survives lost executors.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(a != b).distinct()
    links = materialize(links, "links")
    while True:
        links = materialize(_stars_of_smaller(_stars_of_larger(links).distinct()).distinct(), "stars")
        roots = links.select(F.col("root").alias("node")).distinct()
        rows, nodes = links.agg(F.count("*"), F.count_distinct("node")).first()
        if rows == nodes and links.join(roots, "node", "left_semi").isEmpty():
            return links
