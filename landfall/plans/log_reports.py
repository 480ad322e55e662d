"""Jobs over the raw broker log: routing, offsets, start strategies and reports.

Each job takes a Spark session and the folder holding the tables
(``broker_records``, ``partition_assignment``, ...) and returns a DataFrame.
Where a job's result can be stated in SQL, the statement sits beside it as a
constant; the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import wire
from landfall.functions.timecols import ingest_date, ingest_hour, minute_bucket
from landfall.operators import offsets, profile, records as rec
from landfall.sources.tables import read_assignment, read_envelope, table_path

# Default job settings.
BUCKET_MINUTES = 30
LATE_AFTER_MS = 30 * 60 * 1000


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_envelope(spark, table_path(base, "broker_records"))


def _assignment(spark: SparkSession, base: str) -> DataFrame:
    return read_assignment(spark, table_path(base, "partition_assignment"))


# Distinct records in SQL: copies share every column, so DISTINCT keeps one.
_DISTINCT = "(SELECT DISTINCT * FROM broker_records)"
_ASSIGNED = f"""(SELECT r.* FROM {_DISTINCT} r
    JOIN partition_assignment a ON a.topic = r.topic AND a."partition" = r."partition")"""


def topic_route(spark: SparkSession, base: str, topic: str = "web.click") -> DataFrame:
    """Distinct records of one topic, matched exactly."""
    return rec.distinct_records(rec.topic_filter(_records(spark, base), topic))


TOPIC_ROUTE_SQL = f"SELECT * FROM {_DISTINCT} WHERE topic = 'web.click'"


def assigned_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records of assigned topic-partitions."""
    return rec.distinct_records(rec.assign_partitions(_records(spark, base), _assignment(spark, base)))


ASSIGNED_RECORDS_SQL = f"SELECT * FROM {_ASSIGNED}"


def envelope_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with broker time and raw value renamed."""
    return rec.envelope_projection(rec.distinct_records(_records(spark, base)))


ENVELOPE_METADATA_SQL = f"""SELECT key, topic, "partition", "offset", timestamp AS kafka_ingest_time,
    timestampType, value AS original_data FROM {_DISTINCT}"""


def replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The log with verbatim copies removed."""
    return rec.distinct_records(_records(spark, base))


REPLAY_DEDUP_SQL = f"SELECT * FROM {_DISTINCT}"


def wire_header(spark: SparkSession, base: str) -> DataFrame:
    """Magic byte, schema id and datum of every distinct record."""
    return rec.distinct_records(_records(spark, base)).select(
        "topic", "partition", "offset",
        wire.magic_byte("value").alias("magic_byte"),
        wire.schema_id("value").alias("schema_id"),
        wire.datum("value").alias("datum"))


def unassigned_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Topic-partitions in the log that the consumer is not assigned."""
    return rec.unassigned_topic_report(_records(spark, base), _assignment(spark, base))


UNASSIGNED_PARTITIONS_SQL = f"""SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
    max("offset") AS last_offset, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {_DISTINCT} r
WHERE NOT EXISTS (SELECT 1 FROM partition_assignment a WHERE a.topic = r.topic AND a."partition" = r."partition")
GROUP BY topic, "partition\""""


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Records a producer stored more than once at different offsets."""
    return rec.producer_retry_duplicates(_records(spark, base))


RETRY_DUPLICATES_SQL = f"""SELECT topic, "partition", key, timestamp, min("offset") AS first_offset,
    max("offset") AS last_offset, count(*) AS copies
FROM {_DISTINCT} WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value, timestamp HAVING count(*) >= 2"""


def compacted_view(spark: SparkSession, base: str) -> DataFrame:
    """Newest value of every key; keys whose newest record is a tombstone are gone."""
    return rec.latest_value_per_key(_records(spark, base))


COMPACTED_VIEW_SQL = f"""SELECT topic, "partition", key, "offset", value, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM {_DISTINCT} WHERE key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL"""


def read_earliest(spark: SparkSession, base: str) -> DataFrame:
    """Start every assigned partition at its earliest retained offset."""
    return offsets.start_earliest(_records(spark, base), _assignment(spark, base)) \
        .select("topic", "partition", "offset", "timestamp")


READ_EARLIEST_SQL = f'SELECT topic, "partition", "offset", timestamp FROM {_ASSIGNED}'


def read_from_committed(spark: SparkSession, base: str, default: str = "latest") -> DataFrame:
    """Start each assigned partition at its committed offset (NULL: ``default``)."""
    return offsets.start_committed(_records(spark, base), _assignment(spark, base), default) \
        .select("topic", "partition", "offset", "timestamp")


READ_FROM_COMMITTED_SQL = f"""SELECT r.topic, r."partition", r."offset", r.timestamp FROM {_DISTINCT} r
JOIN partition_assignment a ON a.topic = r.topic AND a."partition" = r."partition"
WHERE a.committed_offset IS NOT NULL AND r."offset" >= a.committed_offset"""


def read_from_time(spark: SparkSession, base: str, start_time: str = "2026-05-10 00:00:00") -> DataFrame:
    """Start each assigned partition at its first offset stamped at or after ``start_time`` (UTC)."""
    return offsets.start_by_time(_records(spark, base), _assignment(spark, base), start_time) \
        .select("topic", "partition", "offset", "timestamp")


READ_FROM_TIME_SQL = f"""WITH a AS {_ASSIGNED},
s AS (SELECT topic, "partition", min("offset") AS start FROM a
      WHERE timestamp >= TIMESTAMPTZ '2026-05-10 00:00:00+00' GROUP BY ALL)
SELECT a.topic, a."partition", a."offset", a.timestamp FROM a JOIN s USING (topic, "partition")
WHERE a."offset" >= s.start"""


def lost_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Assigned partitions whose committed offset is no longer retained."""
    return offsets.data_loss(_records(spark, base), _assignment(spark, base))


LOST_OFFSETS_SQL = f"""SELECT a.topic, a."partition", a.committed_offset, min(r."offset") AS first_offset,
    min(r."offset") - a.committed_offset AS missing_offsets
FROM {_DISTINCT} r JOIN partition_assignment a ON a.topic = r.topic AND a."partition" = r."partition"
WHERE a.committed_offset IS NOT NULL GROUP BY a.topic, a."partition", a.committed_offset
HAVING a.committed_offset < min(r."offset")"""


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of absent offsets inside each topic-partition's range."""
    return offsets.offset_gaps(_records(spark, base))


OFFSET_GAPS_SQL = f"""SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
    "offset" - prev - 1 AS missing FROM (
    SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM (SELECT DISTINCT topic, "partition", "offset" FROM broker_records))
WHERE "offset" - prev > 1"""


def partition_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each assigned partition's committed position trails the log end."""
    return offsets.consumer_lag(_records(spark, base), _assignment(spark, base))


PARTITION_LAG_SQL = f"""SELECT a.topic, a."partition", a.committed_offset, min(r."offset") AS first_offset,
    max(r."offset") + 1 AS end_offset, count(*) AS records, max(r."offset") + 1 - a.committed_offset AS lag
FROM {_DISTINCT} r JOIN partition_assignment a ON a.topic = r.topic AND a."partition" = r."partition"
GROUP BY a.topic, a."partition", a.committed_offset"""


def read_offset_ranges(spark: SparkSession, base: str, length: int = 100) -> DataFrame:
    """Records in [committed, committed + length) of each assigned partition."""
    return offsets.offset_range_read(_records(spark, base), _assignment(spark, base), length) \
        .select(*rec.ENVELOPE_COLUMNS)


READ_OFFSET_RANGES_SQL = f"""SELECT r.* FROM {_DISTINCT} r
JOIN partition_assignment a ON a.topic = r.topic AND a."partition" = r."partition"
WHERE a.committed_offset IS NOT NULL AND r."offset" >= a.committed_offset AND r."offset" < a.committed_offset + 100"""


def _time_columns(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ingest_time"))


def broker_date(spark: SparkSession, base: str) -> DataFrame:
    """The dt partition value of every distinct record."""
    return _time_columns(rec.distinct_records(_records(spark, base))) \
        .withColumn("dt", ingest_date("kafka_ingest_time"))


_UTC = "(timestamp AT TIME ZONE 'UTC')"
BROKER_DATE_SQL = f"""SELECT topic, "partition", "offset", timestamp AS kafka_ingest_time,
    strftime({_UTC}, '%Y-%m-%d') AS dt FROM {_DISTINCT}"""


def broker_hour(spark: SparkSession, base: str) -> DataFrame:
    """The hour partition value of every distinct record."""
    return _time_columns(rec.distinct_records(_records(spark, base))) \
        .withColumn("hour", ingest_hour("kafka_ingest_time"))


BROKER_HOUR_SQL = f"""SELECT topic, "partition", "offset", timestamp AS kafka_ingest_time,
    strftime({_UTC}, '%H') AS "hour" FROM {_DISTINCT}"""


def broker_minute(spark: SparkSession, base: str) -> DataFrame:
    """The minute partition value at the job's 30-minute interval, and at 7 minutes."""
    return _time_columns(rec.distinct_records(_records(spark, base))).withColumns({
        "minute": minute_bucket("kafka_ingest_time", BUCKET_MINUTES),
        "minute_7": minute_bucket("kafka_ingest_time", 7)})


BROKER_MINUTE_SQL = f"""SELECT topic, "partition", "offset", timestamp AS kafka_ingest_time,
    lpad(CAST(minute({_UTC}) // 30 * 30 AS VARCHAR), 2, '0') AS "minute",
    lpad(CAST(minute({_UTC}) // 7 * 7 AS VARCHAR), 2, '0') AS minute_7 FROM {_DISTINCT}"""


def partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records each assigned topic lands in each 30-minute table partition."""
    rows = offsets.start_earliest(_records(spark, base), _assignment(spark, base))
    return (rows.groupBy("topic", ingest_date("timestamp").alias("dt"), ingest_hour("timestamp").alias("hour"),
                         minute_bucket("timestamp", BUCKET_MINUTES).alias("minute"))
            .agg(F.count("*").alias("num_records")))


PARTITION_COUNTS_SQL = f"""SELECT topic, strftime({_UTC}, '%Y-%m-%d') AS dt, strftime({_UTC}, '%H') AS "hour",
    lpad(CAST(minute({_UTC}) // 30 * 30 AS VARCHAR), 2, '0') AS "minute", count(*) AS num_records
FROM {_ASSIGNED} GROUP BY ALL"""


def late_records(spark: SparkSession, base: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Assigned records more than one trigger late, with the partition they land in."""
    rows = offsets.with_lateness(offsets.start_earliest(_records(spark, base), _assignment(spark, base)))
    return (rows.where(F.col("lateness_ms") > late_after_ms)
            .select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ingest_time"),
                    ingest_date("timestamp").alias("dt"), ingest_hour("timestamp").alias("hour"),
                    minute_bucket("timestamp", BUCKET_MINUTES).alias("minute"), "lateness_ms"))


_LATENESS = f"""(SELECT *, greatest(coalesce(
    (epoch_us(max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(timestamp)) // 1000, 0), 0) AS lateness_ms
    FROM {_ASSIGNED})"""
LATE_RECORDS_SQL = f"""SELECT topic, "partition", "offset", timestamp AS kafka_ingest_time,
    strftime({_UTC}, '%Y-%m-%d') AS dt, strftime({_UTC}, '%H') AS "hour",
    lpad(CAST(minute({_UTC}) // 30 * 30 AS VARCHAR), 2, '0') AS "minute", lateness_ms
FROM {_LATENESS} WHERE lateness_ms > 1800000"""


def lateness_by_topic(spark: SparkSession, base: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per assigned topic: records, late records, worst lateness and unset times."""
    rows = offsets.with_lateness(offsets.start_earliest(_records(spark, base), _assignment(spark, base)))
    return (rows.groupBy("topic")
            .agg(F.count("*").alias("records"),
                 F.count_if(F.col("lateness_ms") > late_after_ms).alias("late_records"),
                 F.max("lateness_ms").alias("max_lateness_ms"),
                 F.count_if(F.unix_micros("timestamp") < 0).alias("unset_time_records")))


LATENESS_BY_TOPIC_SQL = f"""SELECT topic, count(*) AS records, count(*) FILTER (WHERE lateness_ms > 1800000) AS late_records,
    max(lateness_ms) AS max_lateness_ms, count(*) FILTER (WHERE epoch_us(timestamp) < 0) AS unset_time_records
FROM {_LATENESS} GROUP BY topic"""


def size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per topic record counts and key and value sizes."""
    return profile.record_size_stats(_records(spark, base))


SIZE_STATS_SQL = f"""SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
    count(*) FILTER (WHERE value IS NULL) AS null_values, min(octet_length(value)) AS min_value_bytes,
    max(octet_length(value)) AS max_value_bytes, sum(octet_length(value)) AS total_value_bytes,
    avg(octet_length(value)) AS avg_value_bytes, max(octet_length(key)) AS max_key_bytes
FROM {_DISTINCT} GROUP BY topic"""


def distinct_keys_daily(spark: SparkSession, base: str) -> DataFrame:
    """Records and estimated distinct keys per topic and UTC day."""
    return profile.approx_distinct_keys_daily(_records(spark, base))


def value_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 payload size per topic."""
    return profile.approx_value_size_quantiles(_records(spark, base))


def hot_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` keys per topic by records."""
    return profile.hot_key_report(_records(spark, base), k)


HOT_KEYS_SQL = f"""WITH d AS {_DISTINCT},
t AS (SELECT topic, count(*) AS total FROM d GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM d WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 10"""
