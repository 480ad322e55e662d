"""Connected components of a large, sparse graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import cut_lineage

# Tasks that the links of a node are spread over if it has all of them.
SPREAD = 1000


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node but the roots; ``root`` is the smallest node reachable.

    ``links`` has two columns, ``a`` and ``b``, of one ordered type. Each pass
    points every node's larger neighbours at its smallest neighbour, then does
    the same for its smaller ones. Components shrink to stars in a number of
    passes that grows with the logarithm of their size. Only minima are taken
    per node, so hubs with very many neighbours are summed before they move, and
    what they pass on to their neighbours is spread over many tasks.
    """
    spark = links.sparkSession
    stars = cut_lineage(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = _fingerprint(stars)
    while state[0]:
        both = stars.union(stars.select("root", "node"))
        smallest = _smallest(both).withColumn("low", F.least("node", "low"))
        up = _passed_on(both.where("root > node"), smallest, state[0])
        smallest = _smallest(up)
        down = _passed_on(up, smallest, state[0]).where("node <> root")
        stars = cut_lineage(spark, down.union(smallest.select("node", "low")).distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    return stars


def _smallest(links: DataFrame) -> DataFrame:
    """``low``, the smallest ``root`` of each ``node``, and ``n``, its number of links."""
    return links.groupBy("node").agg(F.min("root").alias("low"), F.count(F.lit(1)).alias("n"))


def _passed_on(links: DataFrame, smallest: DataFrame, total: int) -> DataFrame:
    """Each link's ``root`` as ``node``, with the ``low`` of its node as the new ``root``.

    A node with more than ``total / SPREAD`` links is split into parts of that
    size. As there are at most ``2 * total`` links, no more than ``2 * SPREAD``
    nodes are split, so their list can be broadcast at any size of the graph.
    """
    parted = smallest.withColumn("parts", F.ceil(F.col("n") / max(1, total // SPREAD)).cast("int"))
    hubs = F.broadcast(parted.where("parts > 1").select("node", F.col("parts").alias("of")))
    dealt = links.join(hubs, "node", "left").withColumn(
        "part", F.pmod(F.xxhash64("root"), F.coalesce("of", F.lit(1))).cast("int")).drop("of")
    lows = parted.select("node", "low", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(lows, ["node", "part"]).select(F.col("root").alias("node"), F.col("low").alias("root"))


def _fingerprint(stars: DataFrame) -> tuple:
    """Count and hash sum of the links: equal for equal sets."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
