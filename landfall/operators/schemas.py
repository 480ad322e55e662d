"""Operators over the schema registry: reader resolution and landing checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import avro_schemas
from landfall.sinks.topic_table import BATCH_COLUMN

SUBJECT_SUFFIX = "-value"

# Columns the landed topic table adds beside the payload fields.
LANDED_COLUMNS = ("topic", "partition", "offset", "kafka_ingest_time", "dt", "hour",
                  "minute", "client_timestamp", "client_dt")
EVENT_TIME_FIELD = "extract_client_timestamp"


def subject_for(topic: str) -> str:
    return topic + SUBJECT_SUFFIX


def latest_schema(registry: DataFrame) -> DataFrame:
    """Each subject's highest version, with its id and schema text as stored."""
    return (registry.groupBy("subject")
            .agg(F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("s"))
            .select(F.regexp_replace("subject", r"-value$", "").alias("topic"),
                    "subject", "s.version", "s.schema_id", "s.schema"))


def payload_name_collisions(registry: DataFrame, event_time_field: str = EVENT_TIME_FIELD) -> DataFrame:
    """Schema versions whose fields clash with landed columns or lack the event-time field."""
    record = F.from_json("schema", "fields array<struct<name: string>>")
    fields = registry.select("subject", "version", record["fields"]["name"].alias("fields"))
    reserved = F.array(*[F.lit(c) for c in LANDED_COLUMNS])
    collisions = (fields.select("subject", "version", F.explode("fields").alias("field"))
                  .where(F.array_contains(reserved, F.lower("field")))
                  .withColumn("problem", F.lit("collision")))
    missing = (fields.where(~F.array_contains("fields", event_time_field))
               .select("subject", "version", F.lit(event_time_field).alias("field"),
                       F.lit("no_event_time").alias("problem")))
    return collisions.unionByName(missing)


class SchemaCollisionError(ValueError):
    """A topic's newest schema cannot be landed beside the table's own columns."""


def check_landable(reader_schema: str, topic: str, event_time_field: str = EVENT_TIME_FIELD) -> None:
    """Raise a clear error before landing a payload whose fields clash with landed columns."""
    names = avro_schemas.top_level_fields(reader_schema)
    clash = [n for n in names if n.lower() in {*LANDED_COLUMNS, BATCH_COLUMN}]
    if clash:
        raise SchemaCollisionError(
            f"topic {topic!r}: payload field(s) {clash} collide with the landed table's columns")


@F.pandas_udf(T.StringType())
def _first_incompatible(previous: pd.Series, current: pd.Series) -> pd.Series:
    return pd.Series([avro_schemas.first_incompatible_field(p, c) for p, c in zip(previous, current)],
                     dtype=object)


def schema_compatibility(registry: DataFrame) -> DataFrame:
    """Per subject version v >= 2: can v read data written with v - 1, and if not, why."""
    cur = registry.alias("cur")
    prev = registry.alias("prev")
    pairs = cur.join(prev, (F.col("cur.subject") == F.col("prev.subject"))
                     & (F.col("prev.version") == F.col("cur.version") - 1))
    return (pairs.select(F.col("cur.subject").alias("subject"), F.col("cur.version").alias("version"),
                         _first_incompatible(F.col("prev.schema"), F.col("cur.schema")).alias("problem"))
            .select("subject", "version", F.col("problem").isNull().alias("compatible"), "problem"))
