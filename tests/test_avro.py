import json

import pyarrow as pa
import pytest

from avro_datums import encode_datum
from landfall.functions import avro_schemas

V1 = json.dumps({"type": "record", "name": "Event", "fields": [
    {"name": "event_id", "type": "long"},
    {"name": "user_id", "type": "long"},
    {"name": "amount", "type": "double"},
    {"name": "extract_client_timestamp", "type": ["null", "string"], "default": None}]})
V2 = json.dumps({"type": "record", "name": "Event", "fields": json.loads(V1)["fields"] + [
    {"name": "channel", "type": "string", "default": "web"}]})
REORDERED = json.dumps({"type": "record", "name": "Event", "fields": [
    {"name": "user_id", "type": "long"},
    {"name": "event_id", "type": "long"},
    {"name": "amount", "type": "double"},
    {"name": "extract_client_timestamp", "type": ["null", "string"], "default": None}]})

# Datums written by the Apache Avro Java library for the schemas above.
GOLDEN_V1 = bytes.fromhex("025c00000000000029400226323032342d30312d30315430303a30333a3532")
GOLDEN_V1_NULL = bytes.fromhex("03ac02000000000000000000")
GOLDEN_V2 = bytes.fromhex("025c00000000000029400226323032342d30312d30315430303a30333a353206617070")


def test_encoder_matches_golden_bytes():
    value = {"event_id": 1, "user_id": 46, "amount": 12.5, "extract_client_timestamp": "2024-01-01T00:03:52"}
    assert encode_datum(V1, value) == GOLDEN_V1
    assert encode_datum(V2, dict(value, channel="app")) == GOLDEN_V2


def test_spark_types():
    t = avro_schemas.struct_type(V2)
    assert [f.name for f in t.fields] == ["event_id", "user_id", "amount", "extract_client_timestamp", "channel"]
    assert t["extract_client_timestamp"].dataType.simpleString() == "string"


def test_compatibility_rules():
    assert avro_schemas.first_incompatible_field(V1, V2) is None
    no_default = json.dumps({"type": "record", "name": "Event", "fields": json.loads(V1)["fields"] + [
        {"name": "channel", "type": "string"}]})
    assert avro_schemas.first_incompatible_field(V1, no_default) == "channel"
    narrowed = json.dumps({"type": "record", "name": "Event", "fields": [
        {"name": "event_id", "type": "int"}]})
    assert avro_schemas.first_incompatible_field(V1, narrowed) == "event_id"


NESTED = json.dumps({"type": "record", "name": "N", "fields": [
    {"name": "a", "type": {"type": "array", "items": {"type": "record", "name": "I", "fields": [
        {"name": "t", "type": ["null", "string"]}, {"name": "m", "type": {"type": "map", "values": "long"}}]}}},
    {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["X", "Y"]}},
    {"name": "b", "type": "boolean"}]})
