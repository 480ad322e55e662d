"""Payload decoding and payload status as Spark jobs.

The schema registry is a small, fixed-size table: it is read once per batch on
the driver (a new version therefore takes effect without a restart) and the
schemas travel to the tasks inside the UDF. Each datum is decoded with the
writer schema its header id names, resolved to the topic's reader schema, by an
Arrow-batched UDF; everything around it (routing, dedup, joins, time columns) is
native Spark.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import avro_columns, avro_schemas, wire
from landfall.operators.joins import bounded_broadcast
from landfall.operators.records import RECORD_KEY, assign_partitions, distinct_records
from landfall.operators.schemas import subject_for

# Ship the decoder with the UDFs by value, so workers need not have the package installed.
for _module in (avro_columns, avro_schemas, wire, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# Payload statuses that mean an error; the others are tombstone and ok.
ERROR_STATUSES = ("bad_frame", "unknown_schema", "corrupt")


@dataclass(frozen=True)
class RegistrySnapshot:
    """The registered schemas as of one moment: ids to schema text, subjects to versions."""

    by_id: dict[int, str] = field(default_factory=dict)
    versions: dict[str, dict[int, tuple[int, str]]] = field(default_factory=dict)

    @classmethod
    def from_rows(cls, rows) -> "RegistrySnapshot":
        by_id: dict[int, str] = {}
        versions: dict[str, dict[int, tuple[int, str]]] = {}
        for r in rows:
            by_id[int(r["schema_id"])] = r["schema"]
            versions.setdefault(r["subject"], {})[int(r["version"])] = (int(r["schema_id"]), r["schema"])
        return cls(by_id, versions)

    @classmethod
    def load(cls, registry: DataFrame) -> "RegistrySnapshot":
        """Collect the registry table; it holds one row per subject version."""
        return cls.from_rows(registry.select("subject", "version", "schema_id", "schema").collect())

    def parsed(self) -> dict[int, avro_schemas.Schema]:
        """Every schema by its id."""
        return {number: avro_schemas.parse_schema(text) for number, text in self.by_id.items()}

    def reader(self, topic: str, version: int | None = None) -> str | None:
        """Schema text of ``version`` (default: the newest) of the topic's value subject."""
        versions = self.versions.get(subject_for(topic))
        if not versions:
            return None
        v = max(versions) if version is None else version
        return versions[v][1] if v in versions else None

    def newest_version(self, topic: str) -> int | None:
        versions = self.versions.get(subject_for(topic))
        return max(versions) if versions else None

    def restricted(self, topic: str, max_version: int) -> "RegistrySnapshot":
        """The registry as it was when ``topic`` had only versions up to ``max_version``."""
        subject = subject_for(topic)
        versions = {s: dict(v) for s, v in self.versions.items()}
        dropped = {sid for ver, (sid, _) in versions.get(subject, {}).items() if ver > max_version}
        versions[subject] = {k: v for k, v in versions.get(subject, {}).items() if k <= max_version}
        still_used = {sid for s, vs in versions.items() for sid, _ in vs.values()}
        by_id = {k: v for k, v in self.by_id.items() if k not in dropped or k in still_used}
        return RegistrySnapshot(by_id, versions)


def payload_type(snapshot: RegistrySnapshot, topic: str, version: int | None = None) -> T.StructType:
    """Spark struct type of the topic's payload under its reader schema."""
    reader = snapshot.reader(topic, version)
    if reader is None:
        raise ValueError(f"no schema registered for topic {topic!r}")
    return avro_schemas.struct_type(reader)


def decoded_value(value: Column | str, snapshot: RegistrySnapshot, topic: str,
                  version: int | None = None, latest_only: bool = False) -> Column:
    """Struct of ``status`` and ``payload`` of a framed value; the payload is NULL unless the status is ``ok``.

    By default each datum is read with the writer schema its header id names and
    resolved to the reader (``version``, default newest). With ``latest_only``
    the header is skipped unchecked and the datum is read as the reader schema
    itself, with no resolution.
    """
    text = snapshot.reader(topic, version)
    if text is None:
        raise ValueError(f"no schema registered for topic {topic!r}")
    reader = avro_schemas.parse_schema(text)
    writers = reader if latest_only else snapshot.parsed()

    def decode(values: pa.Array) -> pa.Array:
        status, payload = avro_columns.decoded(values, writers, reader)
        return pa.StructArray.from_arrays([pa.array(status, pa.string()), payload], ["status", "payload"])

    kind = T.StructType([T.StructField("status", T.StringType()), T.StructField("payload", avro_schemas.struct_type(text))])
    # Filters on decoded fields must not make Spark decode a second time.
    return F.arrow_udf(decode, kind).asNondeterministic()(F.col(value) if isinstance(value, str) else value)


def decoded_event(topic: Column | str, value: Column | str, snapshot: RegistrySnapshot, text_field: str | None = None) -> Column:
    """Struct of ``status`` and ``text`` of the values of all topics, each read with its topic's newest schema.

    ``text`` is the payload's field ``text_field``, NULL where the payload does
    not decode or has no such field. Topics without a schema are read as written.
    """
    writers = snapshot.parsed()
    readers = {s.removesuffix("-value"): avro_schemas.parse_schema(vs[max(vs)][1])
               for s, vs in snapshot.versions.items() if s.endswith("-value") and vs}

    def decode(topics: pa.Array, values: pa.Array) -> pa.Array:
        topics = topics.dictionary_encode()
        number = topics.indices.to_numpy(zero_copy_only=False)
        statuses, texts, places = [], [], []
        for i, name in enumerate(topics.dictionary.to_pylist()):
            places.append(np.flatnonzero(number == i))
            reader = readers.get(name)
            status, payload = avro_columns.decoded(values.take(pa.array(places[-1])), writers, reader)
            statuses.append(pa.array(status, pa.string()))
            known = reader is not None and text_field in [f.name for f in reader.fields]
            texts.append(pc.struct_field(payload, text_field).cast(pa.string()) if known else pa.nulls(len(status), pa.string()))
        columns = [avro_columns.placed(pieces, places, len(values), pa.string()) for pieces in (statuses, texts)]
        return pa.StructArray.from_arrays(columns, ["status", "text"])

    udf = F.arrow_udf(decode, "status string, text string").asNondeterministic()
    return udf(*(F.col(c) if isinstance(c, str) else c for c in (topic, value)))


def avro_decode(records: DataFrame, snapshot: RegistrySnapshot, topic: str,
                version: int | None = None, latest_only: bool = False) -> DataFrame:
    """Distinct records of one topic with their decoded payload as ``raw_data``."""
    rows = distinct_records(records.where(F.col("topic") == F.lit(topic)))
    return rows.select("topic", "partition", "offset",
                       decoded_value("value", snapshot, topic, version, latest_only)["payload"].alias("raw_data"))


def flatten_payload(decoded: DataFrame, payload_fields: list[str]) -> DataFrame:
    """Lift the top-level payload fields to columns beside lineage and broker time."""
    return decoded.select("topic", "partition", "offset",
                          *[F.col("raw_data").getField(f).alias(f) for f in payload_fields],
                          F.col("timestamp").alias("kafka_ingest_time"))


def with_payload_status(records: DataFrame, snapshot: RegistrySnapshot) -> DataFrame:
    """Add ``schema_id`` (header id) and ``status`` to every record."""
    return records.withColumn("schema_id", wire.schema_id("value")) \
        .withColumn("status", decoded_event("topic", "value", snapshot)["status"])


def permissive_status(records: DataFrame, snapshot: RegistrySnapshot) -> DataFrame:
    """Every distinct record with its payload status; nothing fails, nothing is dropped."""
    return with_payload_status(distinct_records(records), snapshot) \
        .select("topic", "partition", "offset", "schema_id", "status")


def decode_errors(records: DataFrame, assignment: DataFrame, snapshot: RegistrySnapshot) -> DataFrame:
    """Assigned records whose payload cannot be decoded, with their original bytes."""
    rows = with_payload_status(distinct_records(assign_partitions(records, assignment)), snapshot)
    return (rows.where(F.col("status").isin(*ERROR_STATUSES))
            .select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ingest_time"),
                    "schema_id", "status", F.col("value").alias("original_data")))


def wire_format_census(records: DataFrame, snapshot: RegistrySnapshot) -> DataFrame:
    """Record counts per topic, payload status and header schema id."""
    return (permissive_status(records, snapshot)
            .groupBy("topic", "status", "schema_id").agg(F.count("*").alias("records")))


def schema_version_mix(records: DataFrame, assignment: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per assigned topic, UTC day and the writer version named by the header id."""
    from landfall.functions.timecols import ingest_date

    framed = distinct_records(assign_partitions(records, assignment).where(wire.well_framed("value")).select(
        *RECORD_KEY, ingest_date("timestamp").alias("dt"), wire.schema_id("value").alias("schema_id")))
    versions = bounded_broadcast(registry.where(F.col("subject").endswith("-value")).select(
        F.regexp_replace("subject", r"-value$", "").alias("topic"),
        F.col("schema_id").cast("bigint").alias("schema_id"),
        F.col("version").alias("writer_version")))
    return (framed.join(versions, ["topic", "schema_id"])
            .groupBy("topic", "dt", "writer_version").agg(F.count("*").alias("records")))
