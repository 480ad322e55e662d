"""A compacted key table: the newest value of every message key, merged per batch.

The table is bucketed by a hash of (topic, partition, key) into folders
``bucket=<n>``. Merging a batch rewrites only the buckets the batch touches
(dynamic partition overwrite): the batch's winners replace older values, and a
winning tombstone is kept as a NULL-value marker so that a later batch cannot
resurrect the key. The view drops the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.records import latest_value_per_key
from landfall.session import cut_lineage
from landfall.sinks.topic_table import path_exists

BUCKETS = 64

KEY_TABLE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("bucket", T.IntegerType(), True),
])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("topic", "partition", "key"), F.lit(BUCKETS)).cast("int")


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, batch_name: str) -> None:
    """Upsert one batch of envelope records into the key table at ``path``."""
    incoming = latest_value_per_key(batch, keep_tombstones=True).withColumn("bucket", _bucket())
    merged = incoming
    if path_exists(spark, path):
        touched = incoming.select("bucket").distinct()
        current = spark.read.schema(KEY_TABLE_SCHEMA).parquet(path).join(F.broadcast(touched), "bucket", "left_semi")
        union = current.unionByName(incoming.select(*[f.name for f in KEY_TABLE_SCHEMA.fields]))
        merged = (union.groupBy("topic", "partition", "key", "bucket")
                  .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("w"))
                  .select("topic", "partition", "key", "w.offset", "w.value", "w.timestamp", "bucket"))
        # The merge reads the buckets it replaces, so materialise it before writing.
        merged = cut_lineage(spark, merged)
    (merged.select(*[f.name for f in KEY_TABLE_SCHEMA.fields]).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The compacted view: one row per live key."""
    return (spark.read.schema(KEY_TABLE_SCHEMA).parquet(path).where(F.col("value").isNotNull())
            .select("topic", "partition", "key", "offset", "value", "timestamp"))
