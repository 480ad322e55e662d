"""Contiguous shards of near-equal byte size.

Rows are put in one global order by range partitioning. Totals per partition
give every partition its starting byte and row; a running sum inside the
partition then gives every row its place in the whole. The line of bytes is cut
at equal distances, and a row belongs to the shard that holds its middle. Shards
are contiguous in the order, and their sizes differ by less than two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import cut_lineage


def contiguous_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    ``size`` names a positive whole-number column. ``order`` should tell all rows
    apart but for exact repeats, which are interchangeable; nulls come first.
    Rows travel with all their columns, so pass only those that are needed. An
    empty table gives an empty result.
    """
    spark = rows.sparkSession
    # Partition numbers are read twice, so the ordered rows are written once.
    dealt = cut_lineage(spark, rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = dealt.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_byte_start"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_start"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_all_bytes"))
    inside = Window.partitionBy("_part").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.join(F.broadcast(starts), "_part").withColumns({
        "_middle": F.col("_byte_start") + F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.col(size) / 2,
        "_row": F.col("_row_start") + F.row_number().over(inside) - 1})
    placed = placed.withColumn("shard", F.least(
        F.lit(shards - 1), F.floor(F.col("_middle") * shards / F.col("_all_bytes"))).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_row") - F.col("_first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))
