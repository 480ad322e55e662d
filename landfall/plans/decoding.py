"""Jobs that decode payloads: decoding views, payload status and device time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import avro_schemas
from landfall.functions.timecols import ingest_date
from landfall.operators import decode, offsets, profile
from landfall.operators.decode import RegistrySnapshot
from landfall.operators.records import assign_partitions, distinct_records
from landfall.operators.schemas import EVENT_TIME_FIELD
from landfall.plans.transform import ingest_transform, with_time_columns
from landfall.sources.tables import read_assignment, read_envelope, read_registry, table_path

LANDED_COLUMNS = ["topic", "partition", "offset", "extract_client_timestamp", "kafka_ingest_time",
                  "dt", "hour", "minute", "client_timestamp", "client_dt"]


def _inputs(spark: SparkSession, base: str):
    records = read_envelope(spark, table_path(base, "broker_records"))
    registry = read_registry(spark, table_path(base, "schema_registry"))
    return records, registry


def _assignment(spark: SparkSession, base: str) -> DataFrame:
    return read_assignment(spark, table_path(base, "partition_assignment"))


def decoded_topic(spark: SparkSession, base: str, topic: str = "web.click", version: int | None = None,
                  latest_only: bool = False) -> DataFrame:
    """Distinct records of ``topic`` with their payload decoded as ``raw_data``."""
    records, registry = _inputs(spark, base)
    return decode.avro_decode(records, RegistrySnapshot.load(registry), topic, version, latest_only)


def decoded_pageviews_latest_only(spark: SparkSession, base: str) -> DataFrame:
    """web.pageview read as if every datum were written with the newest schema."""
    return decoded_topic(spark, base, "web.pageview", None, latest_only=True)


def payload_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record's payload status; nothing fails and nothing is dropped."""
    records, registry = _inputs(spark, base)
    return decode.permissive_status(records, RegistrySnapshot.load(registry))


def flattened_signups(spark: SparkSession, base: str, topic: str = "user.signup") -> DataFrame:
    """user.signup payload fields lifted to columns beside lineage and broker time."""
    records, registry = _inputs(spark, base)
    snapshot = RegistrySnapshot.load(registry)
    rows = distinct_records(records.where(F.col("topic") == topic))
    fields = avro_schemas.top_level_fields(snapshot.reader(topic))
    decoded = rows.withColumn("raw_data", decode.decoded_value("value", snapshot, topic)["payload"])
    return decode.flatten_payload(decoded, fields)


def quarantined_records(spark: SparkSession, base: str) -> DataFrame:
    """Assigned records whose payload cannot be decoded, with their original bytes."""
    records, registry = _inputs(spark, base)
    return decode.decode_errors(records, _assignment(spark, base), RegistrySnapshot.load(registry))


def payload_census(spark: SparkSession, base: str) -> DataFrame:
    """Records per topic, payload status and header schema id."""
    records, registry = _inputs(spark, base)
    return decode.wire_format_census(records, RegistrySnapshot.load(registry))


def writer_versions(spark: SparkSession, base: str) -> DataFrame:
    """Records per assigned topic, day and writer schema version."""
    records, registry = _inputs(spark, base)
    return decode.schema_version_mix(records, _assignment(spark, base), registry)


def topic_rows(spark: SparkSession, base: str, topic: str, version: int | None = None) -> DataFrame:
    """The topic table's rows for ``topic`` (decode, flatten, time columns)."""
    records, registry = _inputs(spark, base)
    return ingest_transform(records, RegistrySnapshot.load(registry), topic, version)


def pageview_rows(spark: SparkSession, base: str) -> DataFrame:
    """Topic table rows of web.pageview at reader version 3."""
    return topic_rows(spark, base, "web.pageview", 3)


def click_rows(spark: SparkSession, base: str) -> DataFrame:
    """Topic table rows of web.click at reader version 2 (not WEB.CLICK)."""
    return topic_rows(spark, base, "web.click", 2)


def order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Topic table rows of shop.order at reader version 3."""
    return topic_rows(spark, base, "shop.order", 3)


def crash_rows(spark: SparkSession, base: str) -> DataFrame:
    """Topic table rows of app.crash at reader version 2."""
    return topic_rows(spark, base, "app.crash", 2)


def landed_records(spark: SparkSession, base: str) -> DataFrame:
    """All assigned records as they land: common columns, one decoding pass over the log."""
    records, registry = _inputs(spark, base)
    snapshot = RegistrySnapshot.load(registry)
    rows = distinct_records(assign_partitions(records, _assignment(spark, base)))
    out = rows.select("topic", "partition", "offset",
                      decode.decoded_event("topic", "value", snapshot, EVENT_TIME_FIELD)["text"].alias(EVENT_TIME_FIELD),
                      F.col("timestamp").alias("kafka_ingest_time"))
    return with_time_columns(out).select(*LANDED_COLUMNS)


def device_times(spark: SparkSession, base: str) -> DataFrame:
    """Device event time of every assigned record, NULL when off-pattern."""
    return landed_records(spark, base).select("topic", "partition", "offset",
                                              "extract_client_timestamp", "client_timestamp")


def device_dates(spark: SparkSession, base: str) -> DataFrame:
    """Device calendar date beside the broker date partition."""
    return landed_records(spark, base).select("topic", "partition", "offset", "client_timestamp",
                                              "client_dt", "dt")


def _skew_ms():
    return F.floor((F.unix_micros("kafka_ingest_time") - F.unix_micros("client_timestamp")) / 1000) \
        .cast("bigint")


def device_date_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Landed records whose device date differs from the broker date partition."""
    return (landed_records(spark, base)
            .where(F.col("client_dt").isNotNull() & (F.col("client_dt") != F.col("dt")))
            .select("topic", "partition", "offset", "dt", "client_dt", _skew_ms().alias("skew_ms")))


def device_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50 and p99 of broker time minus device time per landed topic."""
    q = F.percentile_approx(_skew_ms(), [0.5, 0.99], profile.PERCENTILE_ACCURACY)
    return (landed_records(spark, base).where(F.col("client_timestamp").isNotNull())
            .groupBy("topic").agg(F.count("*").alias("n"), q.alias("q"))
            .select("topic", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms")))


def deduplicated_pageviews(spark: SparkSession, base: str) -> DataFrame:
    """Landed page views collapsed to one row per event id, lowest (partition, offset) kept."""
    rows = pageview_rows(spark, base).where(F.col("event_id").isNotNull())
    return (rows.groupBy("event_id")
            .agg(F.min_by(F.struct("partition", "offset", "user_id", "url", "kafka_ingest_time"),
                          F.struct("partition", "offset")).alias("k"),
                 F.count("*").alias("copies"))
            .select("event_id", "k.partition", "k.offset", "k.user_id", "k.url", "k.kafka_ingest_time",
                    "copies"))
