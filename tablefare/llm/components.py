"""Connected components of a graph of links, by alternating stars.

Every round first ties each node's larger neighbours to the smallest node next
to it, then does the same with the smaller ones. Links thus turn into one star
per component, in a number of rounds that grows with the logarithm of its
length. No node's neighbours ever have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links low < high, each once, and what tells them from other sets of links."""
    pairs = (
        links.where("low <> high")
        .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        .distinct()
        .checkpoint()
    )
    sums = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high")), F.bit_xor(F.hash("high", "low")))
    return pairs, tuple(pairs.agg(*sums).first())


def component_ids(links: DataFrame) -> DataFrame:
    """The component of each linked node, as columns id and component (its smallest node).

    ``links`` has columns low and high of one orderable type, in any order within
    a row; repeated links, links of a node to itself and nulls are without effect.
    A component's smallest node is in the result too; unlinked nodes are not.
    """
    pairs, last = _stored(links)
    while True:
        both = pairs.union(pairs.select("high", "low"))
        near = both.groupBy("low").agg(F.min("high").alias("least"))
        near = near.select("low", F.least("low", "least").alias("least"))
        large = pairs.join(near, "low").select(F.col("least").alias("low"), "high")
        large = large.where("low <> high").distinct()
        near = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(near, "high").select(
            F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low")
        )
        pairs, now = _stored(small)
        if now == last:
            break
        last = now
    roots = pairs.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
