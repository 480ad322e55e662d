"""The per-topic transform: route, decode, flatten and derive time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import avro_schemas, wire
from landfall.functions.timecols import client_date, client_timestamp, ingest_date, ingest_hour, minute_bucket
from landfall.operators.decode import ERROR_STATUSES, RegistrySnapshot, decoded_event, decoded_value
from landfall.operators.records import distinct_records
from landfall.operators.schemas import EVENT_TIME_FIELD, check_landable

TIME_COLUMNS = ["kafka_ingest_time", "dt", "hour", "minute", "client_timestamp", "client_dt"]


def with_time_columns(df: DataFrame, bucket_minutes: int = 30,
                      event_time: str | None = EVENT_TIME_FIELD) -> DataFrame:
    """Add broker-time partition columns and the parsed device time.

    Expects ``kafka_ingest_time`` and, when ``event_time`` is given, that text column.
    """
    ts = F.col("kafka_ingest_time")
    text = F.col(event_time) if event_time else F.lit(None).cast("string")
    return df.withColumns({
        "dt": ingest_date(ts),
        "hour": ingest_hour(ts),
        "minute": minute_bucket(ts, bucket_minutes),
        "client_timestamp": client_timestamp(text),
        "client_dt": client_date(text),
    })


def ingest_transform(records: DataFrame, snapshot: RegistrySnapshot, topic: str,
                     reader_version: int | None = None, bucket_minutes: int = 30,
                     event_time_field: str = EVENT_TIME_FIELD, dedup: bool = True) -> DataFrame:
    """Rows of the topic table for one topic.

    Columns: topic, partition, offset, every top-level payload field of the
    reader schema in its order (NULL when the payload does not decode), then
    kafka_ingest_time, dt, hour, minute, client_timestamp and client_dt.
    """
    return with_event_times(decoded_rows(records, snapshot, topic, reader_version, dedup), bucket_minutes, event_time_field)


def with_event_times(rows: DataFrame, bucket_minutes: int = 30, event_time_field: str = EVENT_TIME_FIELD) -> DataFrame:
    """Add the time columns to decoded rows; device times are NULL for topics without the event time field."""
    return with_time_columns(rows, bucket_minutes, event_time_field if event_time_field in rows.columns else None)


def decoded_rows(records: DataFrame, snapshot: RegistrySnapshot, topic: str, reader_version: int | None = None,
                 dedup: bool = True, with_errors: bool = False) -> DataFrame:
    """Rows of one topic as in ``ingest_transform``, up to kafka_ingest_time: without the columns derived from times.

    ``with_errors`` adds ``_error`` (schema_id, status and original_data) to
    records whose value cannot be decoded.
    """
    rows = records.where(F.col("topic") == F.lit(topic))
    if dedup:
        rows = distinct_records(rows)
    reader = snapshot.reader(topic, reader_version)
    fields: list[str] = []
    if reader is not None:
        check_landable(reader, topic)
        fields = avro_schemas.top_level_fields(reader)
        rows = rows.withColumn("_decoded", decoded_value("value", snapshot, topic, reader_version))
    elif with_errors:
        rows = rows.withColumn("_decoded", decoded_event("topic", "value", snapshot))
    payload = [F.col("_decoded.payload").getField(f).alias(f) for f in fields]
    error = F.when(F.col("_decoded.status").isin(*ERROR_STATUSES), F.struct(
        wire.schema_id("value").alias("schema_id"), F.col("_decoded.status").alias("status"), F.col("value").alias("original_data")))
    return rows.select("topic", "partition", "offset", *payload, F.col("timestamp").alias("kafka_ingest_time"),
                       *([error.alias("_error")] if with_errors else []))
