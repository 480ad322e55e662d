"""Approximate nearest neighbours by cosine with adaptive dimension scans.

Vectors are scaled to length one, rotated at random and dealt to lists by their
nearest centroid. A query probes the lists whose centroids are nearest to it. How
many it takes is measured: some queries are compared with every vector, and all
queries probe as many lists as hold the wanted share of those true neighbours.
Inside a list the distance is summed over blocks of columns. After a random
rotation the part summed so far estimates the whole, with an error that shrinks
with the number of columns, so after each block a hypothesis test drops the
candidates that are very unlikely to beat the best ones so far. What is left is
ranked by the exact cosine of the original vectors in double precision.

Centroids are fitted on a sample of different vectors; every vector is indexed. The number of lists grows
with the vectors, at first in proportion and later with their square root, which keeps both the search for a
vector's list and the scan of a list short. Long lists are split into parts of bounded size, and the queries
of a list into slices, each scanned by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.session import cut_lineage

# Vectors that centroids are fitted on: so many, or so many a list if that is more.
SAMPLE_ROWS = 16_384
SAMPLE_ROWS_PER_LIST = 4
# Wanted length of a list, until the lists are this many times the square root of the number of vectors.
LIST_ROWS = 512
LISTS_PER_ROOT = 1.5
# Similarities to centroids that are held at once.
CLOSENESS_CELLS = 1 << 24
# Share of true neighbours whose lists are probed, and queries that it is measured on, at most.
RECALL = 0.95
TRIALS = 256
PART_ROWS = 8192
# Queries of one list that one task scans for.
SLICE_QUERIES = 8192
BLOCK = 8
# Standard errors that a partial distance must exceed the bound by before a candidate is dropped.
DOUBT = 2.1


@dataclass
class Index:
    """``rotation`` and unit ``centroids`` in the rotated space."""
    rotation: np.ndarray
    centroids: np.ndarray

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors scaled to length one and rotated."""
        wide = vectors.astype(np.float64)
        wide /= np.abs(wide).max(1, keepdims=True)
        return (wide / np.linalg.norm(wide, axis=1, keepdims=True) @ self.rotation).astype(np.float32)

    def nearest(self, placed: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, in no order."""
        count = min(count, len(self.centroids))
        return np.concatenate([np.argpartition(-(block @ self.centroids.T), count - 1, axis=1)[:, :count]
                               for block in blocks(placed, len(self.centroids))])


def blocks(points: np.ndarray, lists: int) -> list[np.ndarray]:
    """``points`` cut so that the similarities of a block to all centroids stay in bounds; at least one block."""
    rows = max(1, CLOSENESS_CELLS // lists)
    return [points[start:start + rows] for start in range(0, max(1, len(points)), rows)]


def wanted_lists(vectors: int) -> int:
    """Number of lists for so many different vectors."""
    return max(1, int(min(vectors // LIST_ROWS, LISTS_PER_ROOT * vectors ** 0.5)))


def matrix(embedding: pa.Array) -> np.ndarray:
    """One row per list; all have the same length."""
    return embedding.flatten().to_numpy(zero_copy_only=False).reshape(len(embedding), -1)


def fitted(sample: np.ndarray, lists: int, seed: int = 3, rounds: int = 8) -> Index:
    """Spherical k-means on a sample of vectors, with no more lists than the sample has directions."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    points = np.unique(Index(rotation, np.empty(0)).placed(sample).round(6), axis=0)
    centroids = points[random.permutation(len(points))[:lists]]
    for _ in range(rounds):
        own = np.concatenate([(block @ centroids.T).argmax(1) for block in blocks(points, len(centroids))])
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-12), centroids).astype(np.float32)
    return Index(rotation, centroids)


def survivors(query: np.ndarray, points: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the ``wanted`` nearest points, found with early abandoning."""
    size = len(query)
    first = np.arange(min(len(points), 4 * wanted))
    distance = ((points[first] - query) ** 2).sum(1)
    rest = np.arange(len(first), len(points))
    if len(rest):
        bound = np.partition(distance, wanted - 1)[wanted - 1]
        partial = np.zeros(len(rest), np.float32)
        for start in range(0, size, BLOCK):
            partial += ((points[rest, start:start + BLOCK] - query[start:start + BLOCK]) ** 2).sum(1)
            done = min(size, start + BLOCK)
            doubt = 1 + DOUBT / np.sqrt(done) if done < size else 1
            keep = partial <= bound * done / size * doubt ** 2
            rest, partial = rest[keep], partial[keep]
        first, distance = np.concatenate([first, rest]), np.concatenate([distance, partial])
    # Ties at the border stay, so that the exact ranking decides them.
    return first[distance <= np.partition(distance, min(wanted, len(first)) - 1)[min(wanted, len(first)) - 1] + 1e-5]


def exact_cosines(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    q, p = query.astype(np.float64), points.astype(np.float64)
    return (p * q).sum(1) / (np.sqrt((p * p).sum(1)) * np.sqrt((q * q).sum()))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def probes_needed(kept: DataFrame, trials: pd.DataFrame, index: Broadcast[Index], wanted: int, recall: float) -> int:
    """Lists to probe so that they hold ``recall`` of the true neighbours of the trial queries.

    ``kept`` has ``vec_id``, ``embedding`` and ``list``, ``trials`` has ``query`` and ``vector``.
    """
    centroids = index.value.centroids
    if len(centroids) == 1 or trials.empty:
        return 1
    turned = index.value.placed(np.stack(trials["vector"]))
    shared = kept.sparkSession.sparkContext.broadcast((trials["query"].to_numpy(), turned))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = shared.value
        score, lists = np.full((len(ids), wanted), -np.inf, np.float32), np.zeros((len(ids), wanted), np.int32)
        for batch in batches:
            if not len(batch):
                continue
            cosines = asked @ index.value.placed(matrix(batch["embedding"])).T
            cosines[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            score = np.hstack([score, cosines])
            lists = np.hstack([lists, np.broadcast_to(batch["list"].to_numpy(), cosines.shape)])
            best = np.argpartition(-score, wanted - 1, axis=1)[:, :wanted]
            score, lists = np.take_along_axis(score, best, 1), np.take_along_axis(lists, best, 1)
        trial, found = np.repeat(np.arange(len(ids), dtype=np.int32), wanted), np.isfinite(score.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (trial, score.ravel(), lists.ravel())],
                                         ["trial", "score", "list"])

    near = (kept.select("vec_id", "embedding", "list").mapInArrow(compared, "trial int, score float, list int")
            .withColumn("_n", F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "list")))
            .where(F.col("_n") <= wanted).select("trial", "list").toPandas())
    if near.empty:
        return 1
    closeness = turned @ centroids.T
    own = closeness[near["trial"], near["list"]]
    return int(np.quantile((closeness[near["trial"]] >= own[:, None]).sum(1), recall, method="inverted_cdf"))


def nearest_neighbours(vectors: DataFrame, queries: Column, wanted: int = 5, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest other vectors of every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` marks the query
    rows. Ties go to the smaller id. Unusable vectors and those whose length is
    not the most common one take no part, repeated rows count once, and an empty
    table gives an empty result.

    The lists that are probed hold about ``recall`` of the true neighbours.

    Of many equal vectors only the ``wanted`` + 1 smallest ids can be anyone's
    neighbours, and equal queries share one search, so copies cost nothing.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks"))
    common = (rows.groupBy(F.size("embedding").alias("n"))
              .agg(F.count(F.lit(1)).alias("count"), F.approx_count_distinct(F.xxhash64("embedding")).alias("different"))
              .orderBy(F.desc("count"), "n").first())
    if common is None:
        return spark.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == common["n"])
    lists = wanted_lists(common["different"])
    # Copies share a hash, so one vector with many of them would crowd out all others.
    sample = rows.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(
        max(SAMPLE_ROWS, SAMPLE_ROWS_PER_LIST * lists)).toPandas()
    rows = rows.distinct()
    index = spark.sparkContext.broadcast(fitted(np.stack(sample["embedding"]), lists))

    def lists_of(count: int):
        @F.arrow_udf("array<int>")
        def column(embedding: pa.Array) -> pa.Array:
            return pa.array(list(index.value.nearest(index.value.placed(matrix(embedding)), count).astype(np.int32)), pa.list_(pa.int32()))

        return column

    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = cut_lineage(spark, rows.select("vec_id", "embedding").distinct().withColumn("_place", place)
                       .where(F.col("_place") <= wanted + 1).drop("_place")
                       .withColumn("list", F.get(lists_of(1)("embedding"), F.lit(0))))
    parts = kept.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    asked = rows.where("asks").groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("query"))
    # Another hash order than that of the sample, whose vectors lie closer to their centroids than others do.
    trials = asked.orderBy(F.xxhash64("vector", F.lit(1))).limit(TRIALS).toPandas()
    probes = probes_needed(kept, trials, index, wanted, recall)
    probing = cut_lineage(spark, asked.select("query", F.explode(lists_of(probes)("vector")).alias("list")))
    slices = probing.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SLICE_QUERIES).cast("int").alias("slices"))
    cuts = bounded_broadcast(cut_lineage(spark, parts.join(slices, "list")))

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    dealt = (kept.join(cuts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("slice", every("slices")).drop("parts", "slices"))
    sent = (probing.join(cuts, "list").withColumn("slice", F.pmod(F.xxhash64("query"), F.col("slices")).cast("int"))
            .withColumn("part", every("parts")).drop("parts", "slices").join(asked, "query"))

    def scan(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        whose, found, scores = [], [], []
        if len(asked) and len(there):
            original = np.stack(there["embedding"])
            points, ids = index.value.placed(original), there["vec_id"].to_numpy()
            wide = np.stack(asked["vector"])
            for query, vector, turned in zip(asked["query"], wide, index.value.placed(wide), strict=True):
                near = survivors(turned, points, wanted + 1)
                score = exact_cosines(vector, original[near])
                best = np.lexsort((ids[near], -score))[:wanted + 1]
                whose.append(np.full(len(best), query))
                found.append(ids[near][best])
                scores.append(score[best])
        return pd.DataFrame({"query": np.concatenate(whose), "vec_id": np.concatenate(found), "score": np.concatenate(scores)}
                            if found else {"query": [], "vec_id": [], "score": []})

    key = ["list", "part", "slice"]
    hits = (sent.groupBy(*key).cogroup(dealt.groupBy(*key))
            .applyInPandas(scan, "query long, vec_id long, score double"))
    order = (F.desc("score"), F.col("vec_id"))
    best = (hits.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("_n") <= wanted + 1).drop("_n"))
    # Every query row takes the results of its vector, without itself.
    asking = (rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding")
              .join(asked, F.col("embedding") == F.col("vector")).select("query_id", "query"))
    return (asking.join(best, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "query").orderBy(*order)))
            .where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score"))
