"""Connected components of a link table, without moving the graph to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``(id, component)``.

    ``links(a, b)`` holds undirected links between long ids; repeated links,
    loops and rows with a null end are harmless. Each round ties every neighbour
    of an id to the smallest one, first among larger neighbours and then among
    smaller ones, which ends in stars around the component's smallest id after a
    number of rounds that grows with the logarithm of the longest chain. Rounds
    are checkpointed to the shared folder, so a lost executor repeats none.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (large.join(least, "a").select("a", "b", "low")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
