"""Mixing sources to target weights with a cap on repetition.

Every source gets a share of the wanted total in proportion to its weight. A
source that would have to repeat its documents more than ``max_epochs`` times is
clamped there, and what it leaves over goes to the others by weight until no
source is above its cap. A source is then taken a whole number of times, plus a
seeded selection of documents that makes up the fraction.

The selection orders the documents of a source by a seeded hash and takes the
first ones up to the fraction. Only sums per hash range are ordered, so a source
that holds most of the corpus is never gathered in one task, and the taken size
misses the target by less than one hash range or one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.session import cut_lineage

# Hash ranges per source: bounds both the ordered rows and the error of the fraction.
RANGES = 1 << 12


def water_filled(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: capped shares of ``total``.

    Sources are clamped in the order of cap to weight. The level that the rest
    share, a size for each unit of weight, rises with every clamping that was
    needed and falls after the last one, so its maximum is the feasible level.
    All sources are clamped if the total exceeds what they can give.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    before = Window.orderBy(cap / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used, weight_used = F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (total - used) / (F.sum("weight").over(everything) - weight_used)
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap, F.col("_level") * F.col("weight"))).drop("_level"))


def mixed(docs: DataFrame, size: Column, row_hash: Column, weights: list[float], share: float,
          max_epochs: float = 2.0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, one row per input row.

    ``weights`` are given to the sources in code point order, null last, and
    repeat. ``share`` is the wanted total as a part of all sizes. ``row_hash``
    is a 64-bit hash that decides which documents make up a fraction; equal rows
    share their fate. An empty table gives an empty result; a source whose
    documents are all empty has a target of zero.
    """
    ranged = docs.withColumns({"size": size.cast("long"), "_range": F.pmod(row_hash, F.lit(RANGES)).cast("int")})
    # Everything but the last join works on these sums; they are written once, so texts are read twice in all.
    sums = cut_lineage(docs.sparkSession, ranged.groupBy("source", "_range").agg(F.sum("size").alias("range_size")))
    sources = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))))
    targets = water_filled(sources.withColumn("weight", weight),
                           F.sum("source_size").over(Window.partitionBy()) * F.lit(share), max_epochs)
    targets = targets.withColumn("_epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(F.lit(0.0)))
    # The hash range at which the fraction is reached; a range counts if at least half of it lies below.
    t = targets.select(F.col("source").alias("_source"), "source_size", "_epochs")
    so_far = F.sum("range_size").over(Window.partitionBy("source").orderBy("_range"))
    fraction = (F.col("_epochs") - F.floor("_epochs")) * F.col("source_size")
    cut = (sums.withColumn("_so_far", so_far).join(t, F.col("source").eqNullSafe(F.col("_source")))
           .where(F.col("_so_far") - F.col("range_size") / 2 <= fraction)
           .groupBy("source").agg(F.max("_range").alias("_cut")))
    c = cut.withColumnRenamed("source", "_source")
    plan = (targets.join(c, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", F.floor("_epochs").cast("int").alias("_whole"),
                    F.when(F.col("_epochs") > F.floor("_epochs"), F.coalesce("_cut", F.lit(-1))).otherwise(-1).alias("_cut")))
    added = [c for c in ("source_size", "target", "copies") if c in docs.columns]
    return (ranged.drop(*added).join(bounded_broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_whole") + (F.col("_range") <= F.col("_cut")).cast("int"))
            .drop("_range", "_source", "_whole", "_cut"))
