"""Data-quality and capacity reports over the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.timecols import ingest_date
from landfall.operators.records import RECORD_KEY, distinct_records

# Relative standard deviation of the distinct-key sketch; keeps estimates well within 5%.
DISTINCT_KEYS_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _sizes(records: DataFrame) -> DataFrame:
    """Distinct records with the byte sizes of key and value in place of the bytes, which so never shuffle."""
    return distinct_records(records.select(*RECORD_KEY, F.octet_length("key").cast("bigint").alias("key_bytes"),
                                           F.octet_length("value").cast("bigint").alias("value_bytes")))


def record_size_stats(records: DataFrame) -> DataFrame:
    """Per topic: records, NULL keys and values, and key and value sizes in bytes."""
    return (_sizes(records).groupBy("topic")
            .agg(F.count("*").alias("records"),
                 F.count_if(F.col("key_bytes").isNull()).alias("null_keys"),
                 F.count_if(F.col("value_bytes").isNull()).alias("null_values"),
                 F.min("value_bytes").alias("min_value_bytes"),
                 F.max("value_bytes").alias("max_value_bytes"),
                 F.sum("value_bytes").alias("total_value_bytes"),
                 F.avg("value_bytes").alias("avg_value_bytes"),
                 F.max("key_bytes").alias("max_key_bytes")))


def approx_distinct_keys_daily(records: DataFrame) -> DataFrame:
    """Per topic and UTC day: exact record count and a HyperLogLog++ distinct-key estimate."""
    return (distinct_records(records)
            .groupBy("topic", ingest_date("timestamp").alias("dt"))
            .agg(F.count("*").alias("records"),
                 F.approx_count_distinct("key", DISTINCT_KEYS_RSD).alias("distinct_keys")))


def approx_value_size_quantiles(records: DataFrame) -> DataFrame:
    """Per topic: exact count and approximate p50, p90, p99 of payload size."""
    q = F.percentile_approx("value_bytes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (_sizes(records).where(F.col("value_bytes").isNotNull())
            .groupBy("topic").agg(F.count("*").alias("n"), q.alias("q"))
            .select("topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def hot_key_report(records: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` keys per topic by distinct records, with their share of the topic.

    Counting is a partial aggregate, so the hottest key is reduced map-side; the
    topic totals are sums of those counts, and the ranking window sees one row
    per (topic, key). ``k`` is the feature.
    """
    counts = distinct_records(records.select(*RECORD_KEY, "key")).groupBy("topic", "key").agg(F.count("*").alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    per_key = counts.where(F.col("key").isNotNull())
    # Binary values order as unsigned bytes in Spark, as the report requires.
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "topic")
            .select("topic", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("_total")).alias("share")))
