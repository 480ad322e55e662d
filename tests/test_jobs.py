"""Named jobs over the smallest tables, each compared with a plain computation or a law that its result must keep."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, duck, duck_rows, norm, spark_rows
from landfall.operators.profile import record_size_stats
from landfall.plans import commit_reports, decoding, landing_jobs, log_reports, registry_reports
from landfall.plans.landing import LandingSettings
from landfall.sources.tables import read_assignment, read_envelope, read_registry

DISTINCT = "(SELECT DISTINCT * FROM broker_records)"


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def landed(spark, small):
    """All landed records of the smallest log."""
    return [r.asDict() for r in decoding.landed_records(spark, small).collect()]


def test_header_fields(spark, small):
    want = duck(small).execute(f'SELECT topic, "partition", "offset", value FROM {DISTINCT}').fetchall()
    got = {(r.topic, r.partition, r.offset): (r.magic_byte, r.schema_id, None if r.datum is None else bytes(r.datum))
           for r in log_reports.wire_header(spark, small).collect()}
    assert got == {(t, p, o): (None, None, None) if v is None else
                   (v[0] if v else None, int.from_bytes(v[1:5], "big") if len(v) >= 5 else None, v[5:]) for t, p, o, v in want}


def test_size_quantiles_and_distinct_keys_are_close(spark, small):
    con = duck(small)
    sizes = defaultdict(list)
    for topic, size in con.execute(f"SELECT topic, octet_length(value) FROM {DISTINCT} WHERE value IS NOT NULL ORDER BY 2").fetchall():
        sizes[topic].append(size)
    rows = log_reports.value_size_quantiles(spark, small).collect()
    assert {r.topic: r.n for r in rows} == {t: len(v) for t, v in sizes.items()}
    for r in rows:
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            own = sizes[r.topic]
            assert sum(s < value for s in own) <= share * len(own) + 1 and sum(s <= value for s in own) >= share * len(own) - 1
    exact = {(t, d): (n, k) for t, d, n, k in con.execute(
        f"SELECT topic, strftime(timestamp, '%Y-%m-%d'), count(*), count(DISTINCT key) FROM {DISTINCT} GROUP BY ALL").fetchall()}
    for r in log_reports.distinct_keys_daily(spark, small).collect():
        records, keys = exact.pop((r.topic, r.dt))
        assert r.records == records and abs(r.distinct_keys - keys) <= max(1, 0.05 * keys)
    assert not exact


def test_payload_bytes_stay_out_of_shuffles(spark, small):
    for job in (log_reports.size_stats, log_reports.value_size_quantiles, log_reports.retry_duplicates, log_reports.hot_keys,
                decoding.writer_versions):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        shuffled = [line for line in plan.splitlines() if "HashAggregate" in line or "Exchange" in line]
        assert shuffled and not any("value#" in line for line in shuffled), job.__name__
    assert record_size_stats(read_envelope(spark, f"{small}/broker_records.parquet").limit(0)).count() == 0


def test_device_time_reports_follow_from_landed_records(spark, small, landed):
    times = {(r.topic, r.partition, r.offset): r.client_timestamp for r in decoding.device_times(spark, small).collect()}
    assert times == {(r["topic"], r["partition"], r["offset"]): r["client_timestamp"] for r in landed}
    dates = {(r.topic, r.partition, r.offset): (r.client_dt, r.dt) for r in decoding.device_dates(spark, small).collect()}
    assert dates == {(r["topic"], r["partition"], r["offset"]): (r["client_dt"], r["dt"]) for r in landed}
    skew = {(r["topic"], r["partition"], r["offset"]): (norm(r["kafka_ingest_time"]) - norm(r["client_timestamp"])) // 1000
            for r in landed if r["client_timestamp"]}
    differing = {(r.topic, r.partition, r.offset): r.skew_ms for r in decoding.device_date_mismatches(spark, small).collect()}
    assert differing == {key: skew[key] for key, (own, broker) in dates.items() if own is not None and own != broker}
    for r in decoding.device_lag_quantiles(spark, small).collect():
        own = sorted(value for key, value in skew.items() if key[0] == r.topic)
        assert r.n == len(own) and abs(sum(value <= r.p50_ms for value in own) - len(own) / 2) <= 1 + own.count(r.p50_ms)


def test_census_versions_and_event_dedup(spark, small):
    statuses = decoding.payload_statuses(spark, small).collect()
    assert {(r.topic, r.status, r.schema_id): r.records for r in decoding.payload_census(spark, small).collect()} == \
        Counter((r.topic, r.status, r.schema_id) for r in statuses)
    versions = {(s.removesuffix("-value"), i): v for s, v, i, _ in duck(small).execute("FROM schema_registry").fetchall()}
    assigned = {(r.topic, r.partition, r.offset): r.timestamp.strftime("%Y-%m-%d") for r in log_reports.read_earliest(spark, small).withColumn(
        "timestamp", F.to_utc_timestamp("timestamp", "UTC")).collect()}
    want = Counter((r.topic, assigned[r.topic, r.partition, r.offset], versions[r.topic, r.schema_id]) for r in statuses
                   if (r.topic, r.partition, r.offset) in assigned and r.status in ("ok", "corrupt") and (r.topic, r.schema_id) in versions)
    assert {(r.topic, r.dt, r.writer_version): r.records for r in decoding.writer_versions(spark, small).collect()} == want
    events = defaultdict(list)
    for r in decoding.pageview_rows(spark, small).where("event_id IS NOT NULL").collect():
        events[r.event_id].append((r.partition, r.offset, r.url))
    assert {r.event_id: ((r.partition, r.offset, r.url), r.copies) for r in decoding.deduplicated_pageviews(spark, small).collect()} == \
        {event: (min(rows), len(rows)) for event, rows in events.items()}


def test_registry_checks(spark):
    # Made up for the test: the second version of one subject clashes with a landed column, the other lacks the event time.
    field = '{{"name": "{}", "type": {}}}'
    text = '["null", "string"], "default": null'
    schema = '{{"type": "record", "name": "R", "fields": [{}]}}'
    time = field.format("extract_client_timestamp", text)
    rows = [("a-value", 1, 1, schema.format(time)), ("a-value", 2, 2, schema.format(f'{time}, {field.format("Offset", chr(34) + "int" + chr(34))}')),
            ("b-value", 1, 3, schema.format(field.format("n", '"long"')))]
    registry = spark.createDataFrame(rows, "subject string, version int, schema_id int, schema string")
    from landfall.operators import schemas

    assert spark_rows(schemas.payload_name_collisions(registry)) == Counter(
        [("a-value", 2, "Offset", "collision"), ("b-value", 1, "extract_client_timestamp", "no_event_time")])
    assert spark_rows(schemas.schema_compatibility(registry)) == Counter([("a-value", 2, False, "Offset")])


def test_registry_jobs_read_the_registry(spark, small):
    assert all(r.compatible for r in registry_reports.version_compatibility(spark, small).collect())
    assert {r.subject for r in registry_reports.name_collisions(spark, small).collect()} >= {"legacy.audit-value"}


def test_stream_reads_the_whole_envelope(spark, small):
    assert spark_rows(landing_jobs.streamed_envelope(spark, small)) == duck_rows(duck(small), "FROM broker_records")[1]


def test_landing_does_not_depend_on_the_trigger(spark, small, landed):
    counts = [{r.topic: r.num_records for r in landing_jobs.triggered_counts(spark, small, now).collect()} for now in (False, True)]
    own = Counter(r["topic"] for r in landed)
    assert counts[0] == counts[1] == {topic: own[topic] for topic in counts[0]} and sum(counts[0].values()) == len(landed)


def test_relanding_a_day_leaves_other_days_alone(spark, small):
    settings, topics, _ = landing_jobs._stream_run(spark, small, "test_reland")
    before = spark_rows(landing_jobs.landed_tables(spark, settings, topics))
    records = read_envelope(spark, f"{small}/broker_records.parquet").where("offset % 2 = 0 OR timestamp < '2026-05-10' OR timestamp >= '2026-05-11'")
    landing_jobs.reland(spark, records, read_registry(spark, f"{small}/schema_registry.parquet"),
                        read_assignment(spark, f"{small}/partition_assignment.parquet"), settings, "2026-05-10", "reland-1")
    after = spark_rows(landing_jobs.landed_tables(spark, settings, topics))
    assert after == Counter({row: n for row, n in before.items() if row[5] != "2026-05-10" or row[2] % 2 == 0}) != before


def test_quarantine_equals_statuses(spark, small):
    wrong = {(r.topic, r.partition, r.offset): r.status for r in decoding.quarantined_records(spark, small).collect()}
    got = landing_jobs.quarantine_errors(spark, small).collect()
    assert {(r.topic, r.partition, r.offset): r.status for r in got} == wrong and len(got) == len(wrong) > 0


def test_file_layout_and_one_hour(spark, small, landed):
    layout = landing_jobs.capped_file_layout(spark, small, 2).collect()
    assert sum(r.num_records for r in layout) == sum(r["topic"] == "web.pageview" for r in landed)
    assert all(r.num_files <= min(2, r.num_records) for r in layout)
    hour = landing_jobs.one_hour_read(spark, small).collect()
    assert {(r.partition, r.offset) for r in hour} == {(r["partition"], r["offset"]) for r in landed if (
        r["topic"], r["dt"], r["hour"]) == ("web.click", "2026-05-10", "20")}
    assert landing_jobs.replayed_append(spark, small).count() == sum(r["topic"] == "web.click" for r in landed)


def test_landing_from_committed_offsets(spark, small, landed):
    start = {(t, p): o for t, p, o in duck(small).execute("FROM partition_assignment").fetchall() if o is not None}
    got = {(r.topic, r.partition, r.offset) for r in landing_jobs.landed_from_committed_lenient(spark, small).collect()}
    assert got == {key for key in ((r["topic"], r["partition"], r["offset"]) for r in landed) if key[2] >= start.get(key[:2], 1 << 60)}


def test_monitoring_rows(spark, small, landed):
    rows = landing_jobs.stream_monitoring_rows(spark, small).collect()
    own = Counter(r["topic"] for r in landed)
    assert {r.data_tag: r.num_records for r in rows} == {r.data_tag: own[r.data_tag] for r in rows} and len(rows) == 6
    assert all(r.process_start_time <= r.delta_time and not r.process_start_time.microsecond for r in rows)
    appended, reported = commit_reports.appended_monitoring(spark, small), commit_reports.commit_monitoring_rows(spark, small)
    assert Counter(r.data_tag for r in appended.collect()) == Counter(r.data_tag for r in reported.collect())


def test_connection_options_and_settings(spark, small):
    options = {r.option: r.value for r in landing_jobs.broker_connection(spark, small).collect()}
    assert options["kafka.security.protocol"] == "SSL" and options["maxOffsetsPerTrigger"] == str(30_000 * 1800)
    assert LandingSettings("/lake/").table("a") == "/lake/data/a"
    view = landing_jobs.compacted_key_table(spark, small)
    assert spark_rows(view) == duck_rows(duck(small), log_reports.COMPACTED_VIEW_SQL)[1]
