"""Decoding jobs against a direct, per-record reading of the same bytes."""

import json
from datetime import datetime, timezone

import duckdb
import pytest

from avro_datums import encode_datum, plain_value
from helpers import data_dir, norm
from landfall.functions.avro_schemas import parse_schema
from landfall.plans import decoding
from landfall.sources.tables import ENVELOPE_SCHEMA


def _expected_status(base):
    con = duckdb.connect()
    reg = con.execute(f"SELECT subject, version, schema_id, schema FROM '{base}/schema_registry.parquet'").fetchall()
    by_id = {r[2]: parse_schema(r[3]) for r in reg}
    rows = con.execute(f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM '{base}/broker_records.parquet'").fetchall()
    out = {}
    for topic, part, off, value in rows:
        sid = int.from_bytes(value[1:5], "big") if value is not None and len(value) >= 5 else None
        if value is None:
            status = "tombstone"
        elif len(value) < 5 or value[0] != 0:
            status = "bad_frame"
        elif sid not in by_id:
            status = "unknown_schema"
        else:
            try:
                plain_value(by_id[sid], value[5:], 0)
                status = "ok"
            except IndexError:
                status = "corrupt"
        out[(topic, part, off)] = (sid, status)
    return out


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_payload_status(spark, base_name):
    base = f"{data_dir()}/{base_name}"
    got = {(r.topic, r.partition, r.offset): (r.schema_id, r.status)
           for r in decoding.payload_statuses(spark, base).collect()}
    assert got == _expected_status(base)


def test_click_rows_resolve_versions(spark, sf001):
    rows = decoding.click_rows(spark, sf001)
    assert rows.columns[:10] == ["topic", "partition", "offset", "event_id", "user_id", "element", "x", "y",
                                 "extract_client_timestamp", "tags"]
    got = rows.collect()
    assert all(r.topic == "web.click" for r in got)
    decoded = [r for r in got if r.event_id is not None]
    assert decoded and all(r.tags is not None for r in decoded)
    assert any(r.tags == [] for r in decoded)


def test_latest_only_reads_old_versions_as_null(spark, sf001):
    strict = {(r.partition, r.offset): r.raw_data for r in decoding.decoded_pageviews_latest_only(spark, sf001).collect()}
    resolved = {(r.partition, r.offset): r.raw_data
                for r in decoding.decoded_topic(spark, sf001, "web.pageview").collect()}
    assert strict.keys() == resolved.keys()
    assert sum(v is None for v in strict.values()) > sum(v is None for v in resolved.values())


def test_landed_records_event_time_matches_full_decode(spark, sf001):
    full = {}
    for fn in (decoding.pageview_rows, decoding.click_rows, decoding.order_rows, decoding.crash_rows):
        for r in fn(spark, sf001).select("topic", "partition", "offset", "extract_client_timestamp",
                                         "client_timestamp").collect():
            full[(r[0], r[1], r[2])] = (r[3], norm(r[4]))
    landed = {(r[0], r[1], r[2]): (r[3], norm(r[4])) for r in decoding.landed_records(spark, sf001).select(
        "topic", "partition", "offset", "extract_client_timestamp", "client_timestamp").collect()}
    common = full.keys() & landed.keys()
    assert common and all(full[k] == landed[k] for k in common)


def test_one_decoding_step_for_rows_filtered_on_payload_fields(spark, sf001):
    for job in (decoding.deduplicated_pageviews, decoding.device_date_mismatches, decoding.quarantined_records, decoding.device_lag_quantiles):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, job.__name__


def test_flattened_payload_keeps_names_order_and_nesting(spark, tmp_path):
    # Made up for the test: one order with nested lines, one tombstone.
    schema = json.dumps({"type": "record", "name": "Order", "fields": [
        {"name": "order_id", "type": "long"}, {"name": "note", "type": ["null", "string"], "default": None},
        {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "Line", "fields": [
            {"name": "sku", "type": "string"}, {"name": "size", "type": {"type": "record", "name": "Size", "fields": [
                {"name": "mm", "type": "int"}]}}]}}}]})
    order = {"order_id": 7, "note": None, "lines": [{"sku": "a", "size": {"mm": 3}}, {"sku": "b", "size": {"mm": -1}}]}
    framed = b"\x00\x00\x00\x00\x05" + encode_datum(schema, order)
    at = datetime(2026, 5, 10, tzinfo=timezone.utc)
    log = spark.createDataFrame([(None, framed, "order", 0, 1, at, 0), (None, None, "order", 0, 2, at, 0)], ENVELOPE_SCHEMA)
    registry = spark.createDataFrame([("order-value", 1, 5, schema)], "subject string, version int, schema_id int, schema string")
    log.write.parquet(f"{tmp_path}/broker_records.parquet")
    registry.write.parquet(f"{tmp_path}/schema_registry.parquet")
    got = decoding.flattened_signups(spark, str(tmp_path), "order").orderBy("offset")
    assert got.columns == ["topic", "partition", "offset", "order_id", "note", "lines", "kafka_ingest_time"]
    first, second = (r.asDict(True) for r in got.collect())
    assert {k: first[k] for k in order} == order and second["offset"] == 2 and all(second[k] is None for k in order)
