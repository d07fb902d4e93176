"""Connected components of a link table, for any component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import settle


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and the node itself.

    ``large``: only neighbours above the node move; otherwise those below it, and the node.
    """
    if large:
        links = links.union(links.select("low", "high")).toDF("high", "low")
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    lowest = lowest.select("high", F.least("high", "lowest").alias("lowest"))
    if large:
        moved = links.where("low > high").join(lowest, "high").select("low", "lowest")
    else:
        moved = links.join(lowest, "high").select("low", "lowest").union(lowest)
    return moved.toDF("high", "low").where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node but the smallest ones.

    ``links`` has two columns of integer node ids; order, repeated and null rows don't
    matter. Large and small star steps alternate until nothing changes: the number of
    links never grows, and the rounds grow with the logarithm of the longest chain. Each
    round is stored in the shared checkpoint folder.
    """
    first, second = links.columns
    links = settle(
        links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .where(f"`{first}` != `{second}`").distinct())
    print_of = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))]
    before = None
    while (now := links.agg(*print_of).first()) != before and now[0]:
        before = now
        links = settle(_star(_star(links, large=True), large=False))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
