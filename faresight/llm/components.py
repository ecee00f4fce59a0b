"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.batches import materialize


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Links as distinct (a, b) with a > b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every linked node, the component being its smallest node.

    ``links`` has two long columns ``a`` and ``b``. Each round points every
    larger neighbour of a node at the node's smallest neighbour, then every
    smaller one too, until the links form stars. A row leaves the cluster only
    as part of a count and a checksum; nodes with many links are joined to
    their minimum, never gathered in one row. Links with a null are ignored.
    """
    links = materialize(_towards_smaller(links.where("a is not null and b is not null")), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = state
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _towards_smaller(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        links = materialize(_towards_smaller(small), "links")
