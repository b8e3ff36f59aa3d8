"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node on one side of it to the least of its neighbourhood."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if larger:
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return new.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, component), the least node in reach.

    ``links`` has the columns a and b (bigint); direction and repeats don't
    matter.  Every round links nodes to the least node of their neighbourhood,
    first the larger neighbours and then the smaller ones, until each component
    is a star; that takes few rounds even for long chains.  No step needs the
    neighbours of a node together, and each round is saved to the shared folder.
    """
    links = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_stars(_stars(both, larger=True), larger=False), "component-links")
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
