"""Hard negatives for contrastive training, found with angular triangle filtering.

An anchor's positives are the rows of its own label with the highest scores, its
hard negatives rows of other labels that score somewhat less than a positive. A
score is the inner product of whole-number vectors.

Every row keeps the angle to the nearest of some reference directions. For an
anchor at another angle to the same reference, the triangle inequality of angles
limits the angle between the two, and with the norms their score. So the scores
that an anchor still looks for allow a window of stored angles. Rows lie in the
order of their angles, and only those inside the window are scored.

Anchors are sent to all rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.whole_vectors import matrix, of_common_length, whole
from landfall.operators.joins import bounded_broadcast
from landfall.session import cut_lineage

REFERENCES = 64
# Searches that are sent to the rows at once.
BLOCK_SEARCHES = 16_384
# Searches that are scored in one product.
RUN_SEARCHES = 256
# Radians by which windows are widened, far more than rounding can amount to.
SLACK = 1e-6
FOUND = "search long, score long, vec_id long"


def angles(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every point to every unit reference; that of a zero vector means nothing."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return np.arccos(np.clip(points @ references.T / np.maximum(norms, 1e-300), -1, 1))


@dataclass
class Searches:
    """Vectors, and what each looks for: the ``wanted`` highest scores from ``low`` to ``high``.

    ``same`` tells whether rows of the search's own label are wanted, or those of all others.
    """
    number: np.ndarray
    points: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    wanted: int
    references: np.ndarray
    angle: np.ndarray = field(init=False)
    norm: np.ndarray = field(init=False)

    def __post_init__(self):
        self.angle, self.norm = angles(self.points, self.references), np.linalg.norm(self.points, axis=1)

    def windows(self, low: np.ndarray, reference: int, angle: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every search the range of rows, sorted by ``angle``, that may score from ``low`` to ``high``."""
        least, most, own = norm.min(), norm.max(), self.angle[:, reference]
        with np.errstate(divide="ignore", invalid="ignore"):
            lowest = low / (self.norm * np.where(low > 0, most, least))
            highest = self.high / (self.norm * np.where(self.high > 0, least, most))
        # Zero vectors have no angle, so nothing is known about them.
        free = (self.norm == 0) | (least == 0)
        widest = np.where(free, np.pi, np.arccos(np.clip(lowest, -1, 1)))
        closest = np.where(free, 0, np.arccos(np.clip(highest, -1, 1)))
        first = np.where(free, -np.inf, np.maximum(own - widest, closest - own) - SLACK)
        last = np.where(free, np.inf, np.minimum(own + widest, 2 * np.pi - own - closest) + SLACK)
        none = ~free & (lowest > 1 + SLACK)
        return np.searchsorted(angle, first), np.where(none, 0, np.searchsorted(angle, last, "right"))


def highest_scores(batches: Iterator[pa.RecordBatch], searches: Searches) -> Iterator[pa.RecordBatch]:
    """The rows of all batches that each search wants, ties to smaller ids."""
    count, wanted = len(searches.number), searches.wanted
    best = pd.DataFrame({"search": np.empty(0, np.int64), "score": np.empty(0), "vec_id": np.empty(0, np.int64)})
    low = searches.low.copy()
    for batch in batches:
        if not len(batch):
            continue
        points, label = matrix(batch["point"], searches.points.shape[1]), batch["label_key"].to_numpy()
        ids, reference, angle = (batch[name].to_numpy() for name in ("vec_id", "reference", "angle"))
        order = np.lexsort((angle, reference))
        points, label, ids, reference, angle = points[order], label[order], ids[order], reference[order], angle[order]
        norm = np.linalg.norm(points, axis=1)
        borders = np.flatnonzero(np.diff(reference, prepend=-1, append=-1))
        found = [best]
        for start, end in zip(borders[:-1], borders[1:], strict=True):
            first, last = searches.windows(low, reference[start], angle[start:end], norm[start:end])
            asking = np.flatnonzero(first < last)
            asking = asking[np.argsort(first[asking], kind="stable")]
            for run in np.split(asking, range(RUN_SEARCHES, len(asking), RUN_SEARCHES)):
                if not len(run):
                    continue
                rows = slice(start + first[run].min(), start + last[run].max())
                score = searches.points[run] @ points[rows].T
                fits = (score >= low[run, None]) & (score <= searches.high[run, None])
                fits &= (searches.label[run, None] == label[rows]) == searches.same
                if score.shape[1] > wanted:
                    fits &= score >= np.partition(np.where(fits, score, -np.inf), -wanted, axis=1)[:, -wanted, None]
                search, row = np.nonzero(fits)
                found.append(pd.DataFrame({"search": run[search], "score": score[search, row], "vec_id": ids[rows][row]}))
        best = pd.concat(found).sort_values(["search", "score", "vec_id"], ascending=[True, False, True])
        place = best.groupby("search").cumcount()
        best = best[place < wanted]
        # Later rows must reach the last of the wanted scores, once there are enough.
        full = best[place[place < wanted] == wanted - 1]
        low[full["search"]] = np.maximum(low[full["search"]], full["score"])
    yield pa.RecordBatch.from_arrays([pa.array(searches.number[best["search"]]), pa.array(best["score"].to_numpy().astype(np.int64)),
                                      pa.array(best["vec_id"].to_numpy())], ["search", "score", "vec_id"])


def searched(rows: DataFrame, asked: DataFrame, references: np.ndarray, same: bool, wanted: int) -> DataFrame:
    """``search`` and ``best``: the wanted rows (``order``, the negative score, and ``vec_id``), best first.

    ``asked`` has ``search``, ``point``, ``label_key``, ``low`` and ``high``.
    """
    spark = rows.sparkSession
    asked = cut_lineage(spark, asked)
    blocks = -(-asked.count() // BLOCK_SEARCHES)

    def block(number: int) -> DataFrame:
        part = asked.where(F.pmod(F.hash("search"), F.lit(blocks)) == number).toPandas()
        if part.empty:
            return spark.createDataFrame([], FOUND)
        shared = spark.sparkContext.broadcast(Searches(
            part["search"].to_numpy(), np.stack(part["point"]).astype(np.float64), part["label_key"].to_numpy(),
            part["low"].to_numpy(), part["high"].to_numpy(), same, wanted, references))
        return rows.mapInArrow(lambda batches: highest_scores(batches, shared.value), FOUND)

    found = reduce(DataFrame.unionAll, map(block, range(blocks)), spark.createDataFrame([], FOUND))
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")))
    return cut_lineage(spark, found.groupBy("search").agg(F.slice(in_order, 1, wanted).alias("best")))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, scale: int = 256,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``;
    ``anchors`` marks the anchors. Components become ``floor(scale * x)``. For
    each of an anchor's ``positives`` best rows of its label, the result has the
    ``negatives`` best rows of other labels that score between ``least_percent``
    and ``most_percent`` of it: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. Ties go to the smaller id.

    Rows without label, those that ``whole_vectors`` has no whole numbers for and those whose length
    is not the most common one take no part; repeated rows count once. Positives that score
    below zero have no negatives, and an empty table gives an empty result.

    Of many equal rows only the smallest ids can be anyone's positives or
    negatives, and equal anchors share one search, so copies cost nothing.
    """
    spark = vectors.sparkSession
    key = F.xxhash64("label_key", "point")
    rows, size = of_common_length(vectors.where(F.col("label").isNotNull()).select(
        "vec_id", F.col("label").cast("long").alias("label_key"), whole(F.col("embedding"), scale).alias("point"),
        F.coalesce(anchors, F.lit(False)).alias("asks")), "point")
    if not size:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    sample = np.array([row["point"] for row in rows.select("point").distinct().orderBy(F.xxhash64("point")).limit(REFERENCES).collect()],
                      np.float64)
    references = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)

    @F.arrow_udf("struct<reference: int, angle: double>")
    def nearest_reference(point: pa.Array) -> pa.Array:
        points = matrix(point, size)
        found = angles(points, references)
        nearest = np.where(points.any(1), found.argmin(1), -1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(nearest), pa.array(found[np.arange(len(found)), nearest])], ["reference", "angle"])

    copy = F.row_number().over(Window.partitionBy("label_key", "point").orderBy("vec_id"))
    kept = (rows.select("vec_id", "label_key", "point").distinct().withColumn("copy", copy)
            .where(F.col("copy") <= max(positives, negatives) + 1).withColumn("place", nearest_reference("point"))
            .select("vec_id", "label_key", "point", "place.*").sortWithinPartitions("reference", "angle"))
    kept = cut_lineage(spark, kept)

    asking = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), key.alias("search")).distinct()
    searches = cut_lineage(spark, rows.where("asks").select(key.alias("search"), "label_key", "point").dropDuplicates(["search"]))
    # One more than wanted, because an anchor may find itself.
    own = searched(kept, searches.select("*", F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")), references, True, positives + 1)
    others = F.slice(F.filter("best", lambda row: row["vec_id"] != F.col("anchor_id")), 1, positives)
    pairs = cut_lineage(spark, asking.join(bounded_broadcast(own), "search").select("anchor_id", "search", F.explode(others).alias("row"))
                        .select("anchor_id", "search", F.col("row.vec_id").alias("positive_id"), (-F.col("row.order")).alias("positive_score"))
                        .where("positive_score >= 0"))
    windows = pairs.select("search", "positive_score").distinct()
    window = F.xxhash64("search", "positive_score")
    asked = windows.join(searches, "search").select(
        window.alias("search"), "label_key", "point",
        F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double").alias("low"),
        F.expr(f"{most_percent} * positive_score div 100").cast("double").alias("high"))
    hard = searched(kept, asked, references, False, negatives)
    return (pairs.withColumn("search", window).join(bounded_broadcast(hard), "search")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "row"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("row.order")).alias("negative_score")))
