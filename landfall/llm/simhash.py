"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles. Two documents are linked if their fingerprints differ in
at most ``radius`` bits.

Links are found without comparing all pairs and without missing any. Each bit
position gets a non-zero vector of ``radius`` + 1 bits. Each non-zero vector of
that length gives one table, whose mask holds the positions with an odd inner
product. The vectors of any ``radius`` positions leave some vector orthogonal to
all of them, so two fingerprints that differ only there agree under its mask and
meet in that table. For radius 4 this takes 31 tables with keys of about 32 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.text import row_key
from landfall.session import cut_lineage

HASH_SEED = 42
# Fingerprints compared at once in one task. Larger buckets are split, and every two parts are compared.
PART = 4096
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of UTF-8 text; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        block = range(start, min(count, start + _BLOCK))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED) for i in block),
                             np.uint64, len(block))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_buffer().to_pybytes(), shingle) for t in texts.cast(pa.large_binary())), pa.int64())

    return column(F.coalesce(text, F.lit("")))


def covering_masks(radius: int) -> list[int]:
    """64-bit masks, signed, one of which avoids any given set of up to ``radius`` positions."""
    vectors = [i % ((2 << radius) - 1) + 1 for i in range(64)]
    masks = [sum(((v & t).bit_count() & 1) << i for i, v in enumerate(vectors)) for t in range(1, 2 << radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def nearby(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a chain of neighbours to one of them.

    A fingerprint that has been reached is not compared again, so a dense group
    costs about one pass over it.
    """
    links, rest = [], np.unique(prints)
    while rest.size > 1:
        hub, rest = rest[0], rest[1:]
        reached = [hub]
        while reached and rest.size:
            close = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= radius
            if close.any():
                found, rest = rest[close], rest[~close]
                links += [(int(hub), int(x)) for x in found]
                reached += list(found)
    return links


def linked_fingerprints(prints: DataFrame, radius: int, part: int = PART) -> DataFrame:
    """(``a``, ``b``): links that connect the distinct values of ``fp`` exactly as all pairs within ``radius`` would."""
    tables = F.array(*[F.struct(F.lit(i).cast("byte").alias("t"), F.lit(m).alias("m"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = (prints.select("fp", F.explode(tables).alias("x"))
             .select("fp", F.col("x.t").alias("table"), F.col("fp").bitwiseAND(F.col("x.m")).alias("key")))
    # Spark takes the size of exploded rows for that of their source and would broadcast them, so it is told to merge.
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").hint("merge")
    parts = F.ceil(F.col("n") / part).cast("int")
    met = (keyed.join(sizes, ["table", "key"]).withColumn("parts", parts)
           .withColumn("mine", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .where("parts = 1 or mine <> other")
           .groupBy("table", "key", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"))
           .agg(F.collect_list("fp").alias("prints")))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in nearby(g.values.to_numpy(), radius)] for g in groups], kind)

    return met.select(F.explode(links("prints")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp``, ``component_id`` and ``root`` for every row of ``docs``.

    ``component_id`` is the smallest id in the group of linked documents, the
    document's own included; null ids count only where a group has no other.
    ``root``, the smallest fingerprint of the group, is its own even where ids
    are null or repeated and groups share a ``component_id``.
    Null and blank texts have fingerprint zero and are linked like any other.
    ``text_key`` tells rows with a repeated id apart. Only fingerprints and ids
    are shuffled, never texts.
    """
    spark = docs.sparkSession
    rows = cut_lineage(spark, docs.select("doc_id", row_key(F.col("text")).alias("text_key"),
                                          fingerprints(F.col("text"), shingle).alias("fp")))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("low"))
    roots = connected_components(linked_fingerprints(distinct.select("fp"), radius))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    smallest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fp", "component_id", "root")
    return rows.join(groups, "fp").select("doc_id", "text_key", "fp", "component_id", "root")
