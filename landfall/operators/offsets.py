"""Offset positions, start strategies and order-dependent reports per topic-partition.

Anything that depends on a record's place in its partition (its rank, the
records before it) is computed in offset blocks: offsets are grouped into
blocks of ``2**BLOCK_BITS`` consecutive offsets, a window over the small table of
per-block aggregates supplies what the earlier blocks contribute, and a second
window runs inside each block. No window ever holds more than one block of
records, so a partition holding a third of the log is still spread over many
tasks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import bounded_broadcast
from landfall.operators.records import PARTITION_KEY, assign_partitions, distinct_records

BLOCK_BITS = 16
_BLOCK = "_offset_block"


def _with_block(df: DataFrame, block_bits: int) -> DataFrame:
    return df.withColumn(_BLOCK, F.shiftright(F.col("offset"), block_bits))


def with_offset_rank(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``offset_rank`` (0-based position by offset) and ``partition_records``.

    ``records`` must hold one row per (topic, partition, offset).
    """
    b = _with_block(records, block_bits)
    blocks = b.groupBy(*PARTITION_KEY, _BLOCK).agg(F.count("*").alias("_n"))
    by_block = Window.partitionBy(*PARTITION_KEY).orderBy(_BLOCK)
    blocks = blocks.select(
        *PARTITION_KEY, _BLOCK,
        F.coalesce(F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*PARTITION_KEY)).alias("partition_records"),
    )
    in_block = Window.partitionBy(*PARTITION_KEY, _BLOCK).orderBy("offset")
    return (b.join(blocks, [*PARTITION_KEY, _BLOCK])
            .withColumn("offset_rank", F.col("_start") + F.row_number().over(in_block) - 1)
            .drop(_BLOCK, "_start"))


def with_lateness(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``lateness_ms``: the highest timestamp among lower offsets minus the record's own, or 0.

    ``records`` must hold one row per (topic, partition, offset).
    """
    b = _with_block(records, block_bits).withColumn("_ts", F.unix_micros("timestamp"))
    by_block = Window.partitionBy(*PARTITION_KEY).orderBy(_BLOCK)
    carry = (b.groupBy(*PARTITION_KEY, _BLOCK).agg(F.max("_ts").alias("_bmax"))
             .select(*PARTITION_KEY, _BLOCK,
                     F.max("_bmax").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_carry")))
    in_block = Window.partitionBy(*PARTITION_KEY, _BLOCK).orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.greatest(F.col("_carry"), F.max("_ts").over(in_block))
    late = F.greatest(F.coalesce(prev - F.col("_ts"), F.lit(0)), F.lit(0))
    return (b.join(carry, [*PARTITION_KEY, _BLOCK])
            .withColumn("lateness_ms", F.floor(late / 1000).cast("bigint"))
            .drop(_BLOCK, "_ts", "_carry"))


def offset_gaps(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each topic-partition's range."""
    offsets = _with_block(distinct_records(records).select(*PARTITION_KEY, "offset"), block_bits)
    by_block = Window.partitionBy(*PARTITION_KEY).orderBy(_BLOCK)
    carry = (offsets.groupBy(*PARTITION_KEY, _BLOCK).agg(F.max("offset").alias("_bmax"))
             .select(*PARTITION_KEY, _BLOCK,
                     F.max("_bmax").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_carry")))
    in_block = Window.partitionBy(*PARTITION_KEY, _BLOCK).orderBy("offset")
    prev = F.coalesce(F.lag("offset").over(in_block), F.col("_carry"))
    return (offsets.join(carry, [*PARTITION_KEY, _BLOCK])
            .withColumn("_prev", prev)
            .where(F.col("offset") - F.col("_prev") > 1)
            .select(*PARTITION_KEY,
                    (F.col("_prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("_prev") - 1).alias("missing")))


def partition_extent(records: DataFrame) -> DataFrame:
    """Per topic-partition: lowest and highest present offset and distinct offsets."""
    return (distinct_records(records).groupBy(*PARTITION_KEY)
            .agg(F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count("*").alias("records")))


def consumer_lag(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """How far each assigned partition's committed position trails the end of the log."""
    extent = partition_extent(assign_partitions(records, assignment))
    return (extent.join(bounded_broadcast(assignment), PARTITION_KEY)
            .select(*PARTITION_KEY, "committed_offset", "first_offset",
                    (F.col("last_offset") + 1).alias("end_offset"), "records",
                    (F.col("last_offset") + 1 - F.col("committed_offset")).alias("lag")))


def data_loss(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Assigned partitions whose committed offset lies below the first retained offset."""
    extent = partition_extent(assign_partitions(records, assignment))
    return (extent.join(bounded_broadcast(assignment), PARTITION_KEY)
            .where(F.col("committed_offset").isNotNull()
                   & (F.col("committed_offset") < F.col("first_offset")))
            .select(*PARTITION_KEY, "committed_offset", "first_offset",
                    (F.col("first_offset") - F.col("committed_offset")).alias("missing_offsets")))


class DataLossError(RuntimeError):
    """Offsets the consumer should read next are no longer in the log."""


def check_data_loss(records: DataFrame, assignment: DataFrame, fail_on_data_loss: bool = True) -> list:
    """Raise ``DataLossError`` naming the lost partitions, when configured to.

    Only the (small) list of lost partitions comes to the driver.
    """
    lost = data_loss(records, assignment).orderBy(*PARTITION_KEY).collect()
    if lost and fail_on_data_loss:
        names = ", ".join(f"{r.topic}-{r.partition} (committed {r.committed_offset}, "
                          f"first retained {r.first_offset})" for r in lost)
        raise DataLossError(f"data loss in {len(lost)} partition(s): {names}")
    return lost


def start_earliest(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Every distinct record of every assigned partition (start at the lowest offset)."""
    return distinct_records(assign_partitions(records, assignment))


def start_committed(records: DataFrame, assignment: DataFrame, default: str = "latest") -> DataFrame:
    """Records at or past each assigned partition's committed offset.

    A committed offset below the first retained one starts at the first; a NULL
    one starts at ``default``: 'latest' (read nothing) or 'earliest' (read all).
    """
    if default not in ("latest", "earliest"):
        raise ValueError("default must be 'latest' or 'earliest'")
    start = F.col("committed_offset")
    if default == "earliest":
        start = F.coalesce(start, F.lit(-1).cast("bigint"))
    a = bounded_broadcast(assignment.select(*PARTITION_KEY, start.alias("_start")))
    return distinct_records(records.join(a, PARTITION_KEY)
                            .where(F.col("offset") >= F.col("_start")).drop("_start"))


def start_by_time(records: DataFrame, assignment: DataFrame, start_time: str) -> DataFrame:
    """Records from each assigned partition's first offset stamped at or after ``start_time``.

    ``start_time`` is ISO text, in UTC unless it names a zone. Reading is by
    offset from there on, so later offsets with earlier stamps are included and
    earlier offsets with later stamps are not.
    """
    start = datetime.fromisoformat(start_time)
    start = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    assigned = distinct_records(assign_partitions(records, assignment))
    starts = (assigned.where(F.col("timestamp") >= F.lit(start))
              .groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_start")))
    return (assigned.join(starts, PARTITION_KEY)
            .where(F.col("offset") >= F.col("_start")).drop("_start"))


def offset_range_read(records: DataFrame, assignment: DataFrame, length: int = 100) -> DataFrame:
    """Records in [committed_offset, committed_offset + length) of each assigned partition."""
    a = bounded_broadcast(assignment.where(F.col("committed_offset").isNotNull())
                          .select(*PARTITION_KEY, "committed_offset"))
    return distinct_records(records.join(a, PARTITION_KEY)
                            .where((F.col("offset") >= F.col("committed_offset"))
                                   & (F.col("offset") < F.col("committed_offset") + F.lit(length)))
                            .drop("committed_offset"))


def split_by_rank(records: DataFrame, parts: int) -> DataFrame:
    """Add ``part`` (0 .. parts-1): each partition's distinct offsets cut into equal runs.

    Part i holds ranks in [floor(i*n/parts), floor((i+1)*n/parts)); lower
    offsets come first, and for parts=2 the lower half is the smaller one when n is odd.
    """
    ranked = with_offset_rank(distinct_records(records))
    # rank r is in part i exactly when i <= ((r + 1) * parts - 1) / n
    part = F.floor(((F.col("offset_rank") + 1) * F.lit(parts) - 1) / F.col("partition_records")).cast("int")
    return ranked.withColumn("part", part).drop("offset_rank", "partition_records")


def start_latest(present: DataFrame, arriving: DataFrame) -> DataFrame:
    """Records a consumer started at 'latest' reads.

    ``present`` is what the log held at start: each partition starts one past
    its highest offset then, and a partition that was empty starts at its first
    record. ``arriving`` is what came afterwards.
    """
    starts = present.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_start"))
    return (arriving.join(starts, PARTITION_KEY, "left")
            .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))
