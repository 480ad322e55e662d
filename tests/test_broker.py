"""The job on a live broker: its options, and the stream it starts, without a broker."""

import json

import pytest

from landfall.operators.offsets import DataLossError
from landfall.plans import landing_jobs
from landfall.session import new_run_dir
from landfall.sinks.topic_table import read_table
from landfall.sources.tables import ENVELOPE_SCHEMA
from landfall.streaming import landing


def test_options_name_assigned_partitions_cap_and_credentials():
    options = landing.broker_options("b:9093", {"web": [0, 2]}, "team", max_offsets_per_trigger=landing.batch_cap(10, 60),
                                     fail_on_data_loss=False, extra_options={"kafka.ssl.truststore.location": "/t"})
    assert json.loads(options["assign"]) == {"web": [0, 2]}
    assert options["maxOffsetsPerTrigger"] == "600"
    assert options["failOnDataLoss"] == "false"
    assert options["kafka.security.protocol"] == "SSL"
    assert options["kafka.ssl.truststore.location"] == "/t"


def test_production_job_lands_what_its_source_gives(spark, monkeypatch):
    """A folder of files stands in for the broker; schema and payload are made up."""
    schema = json.dumps({"type": "record", "name": "Ping", "fields": [{"name": "n", "type": "long"}]})
    root, asked = new_run_dir(spark, "test-broker"), {}
    row = "CAST('k' AS BINARY), X'000000000106', 'ping', 0, {}L, TIMESTAMP '2026-05-10 20:05:00', 0"
    spark.sql(" UNION ALL ".join("SELECT " + row.format(i) for i in range(7))).toDF(*ENVELOPE_SCHEMA.names) \
        .write.parquet(f"{root}/log")

    def files(session, options):
        asked.update(options)
        return landing.envelope_stream(session, f"{root}/log")

    monkeypatch.setattr(landing, "broker_stream", files)
    registry = spark.createDataFrame([("ping-value", 1, 1, schema)], "subject string, version int, schema_id int, schema string")
    assignment = spark.createDataFrame([("ping", 0, None)], "topic string, partition int, committed_offset bigint")
    run = landing.land_from_broker(spark, "staging", f"{root}/lake", "b:9093", registry, assignment, f"{root}/checkpoint",
                                   records_per_second=2)
    try:
        while not run.commits and run.query.isActive:
            run.query.awaitTermination(1)
    finally:
        run.query.stop()
    assert asked["maxOffsetsPerTrigger"] == "3600" and asked["failOnDataLoss"] == "true"
    rows = read_table(spark, f"{root}/lake/staging/data/ping").select("offset", "n").collect()
    assert sorted(map(tuple, rows)) == [(i, 3) for i in range(7)]


def test_lost_offsets_stop_the_job(spark, sf001):
    with pytest.raises(DataLossError, match="app.crash"):
        landing_jobs.landed_from_committed(spark, sf001)
