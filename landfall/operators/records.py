"""Record-level operators over the broker envelope.

A record is identified by (topic, partition, offset); rows that share these are
verbatim copies (a replayed log segment), and every report works on distinct
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import semi_join_small

RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies collapse in the map-side partial aggregate before the shuffle, so a
    record repeated many times costs no more network than one copy.
    """
    return records.dropDuplicates(RECORD_KEY)


def topic_filter(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, matched exactly (case and white space count)."""
    return records.where(F.col("topic") == F.lit(topic))


def assign_partitions(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Records whose (topic, partition) is assigned to the consumer."""
    return semi_join_small(records, assignment, PARTITION_KEY)


def unassigned_records(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Records of topic-partitions the consumer is not assigned."""
    return semi_join_small(records, assignment, PARTITION_KEY, how="left_anti")


def envelope_projection(records: DataFrame) -> DataFrame:
    """Record metadata the landing job carries, with broker time and raw value renamed."""
    return records.select(
        "key", "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_ingest_time"),
        "timestampType",
        F.col("value").alias("original_data"),
    )


def unassigned_topic_report(records: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per unassigned topic-partition: distinct records and their offset and time range."""
    return (unassigned_records(distinct_records(records), assignment)
            .groupBy(*PARTITION_KEY)
            .agg(F.count("*").alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time")))


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records stored more than once at different offsets by a producer retry.

    Copies share topic, partition, key, value and timestamp. A SHA-256 digest
    stands for the value, so payload bytes never shuffle.
    """
    rows = distinct_records(records.where(F.col("value").isNotNull())
                            .select(*RECORD_KEY, "key", "timestamp", F.sha2("value", 256).alias("_digest")))
    return (rows.groupBy("topic", "partition", "key", "timestamp", "_digest")
            .agg(F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count("*").alias("copies"))
            .where(F.col("copies") >= 2).drop("_digest"))


def latest_value_per_key(records: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Compacted view of the log: the highest-offset record of every non-NULL key.

    A winning tombstone removes the key (kept as a NULL-value row when
    ``keep_tombstones`` is set, for merging later batches). The winner is picked
    with a partial aggregate, so a hot key is reduced map-side before it shuffles;
    verbatim copies of the winner change nothing.
    """
    winners = (records.where(F.col("key").isNotNull())
               .groupBy("topic", "partition", "key")
               .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("w"))
               .select("topic", "partition", "key", "w.offset", "w.value", "w.timestamp"))
    return winners if keep_tombstones else winners.where(F.col("value").isNotNull())
