"""Landing on small, hand-built logs: replay safety, schema growth, visibility, compaction."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from avro_datums import encode_datum
from landfall.operators.decode import RegistrySnapshot
from landfall.plans import corrections, landing
from landfall.plans.landing import LandingSettings, land_batch
from landfall.plans.transform import ingest_transform
from landfall.session import new_run_dir
from landfall.sinks import monitoring
from landfall.sinks import topic_table as tt
from landfall.sinks.errors import read_errors
from landfall.sources.tables import ENVELOPE_SCHEMA
from landfall.streaming.landing import envelope_stream, run_until_drained, start_landing

# Schemas and payloads below are made up for the tests.
V1 = json.dumps({"type": "record", "name": "Ping", "fields": [
    {"name": "n", "type": "long"},
    {"name": "extract_client_timestamp", "type": ["null", "string"], "default": None}]})
V2 = json.dumps({"type": "record", "name": "Ping", "fields": json.loads(V1)["fields"] + [
    {"name": "note", "type": "string", "default": "none"}]})


def _frame(schema_id, schema, value):
    return b"\x00" + schema_id.to_bytes(4, "big") + encode_datum(schema, value)


def _log(spark):
    t = datetime(2026, 5, 10, 20, 5, tzinfo=timezone.utc)
    rows = []
    for i in range(40):
        v = _frame(1, V1, {"n": i, "extract_client_timestamp": "2026-05-10T20:04:00"})
        rows.append((b"k", v, "ping", i % 2, i, t, 0))
    rows.append(rows[3])  # verbatim copy
    rows.append((b"k", None, "ping", 0, 100, t, 0))  # tombstone
    rows.append((b"k", b"\x00\x00\x00\x00\x09\x01", "ping", 1, 101, t, 0))  # unregistered id
    rows.append((b"k", b"\x00\x00\x00\x00\x01\x02", "ping", 1, 102, t, 0))  # truncated datum
    rows.append((None, b"{\"n\": 1}", "ping", 0, 103, t, 0))  # legacy JSON text
    rows.append((b"k", _frame(1, V1, {"n": 5, "extract_client_timestamp": None}), "other", 0, 0, t, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _registry(spark, versions=(1, 2)):
    rows = [("ping-value", 1, 1, V1), ("ping-value", 2, 2, V2)]
    return spark.createDataFrame([r for r in rows if r[1] in versions],
                                 "subject string, version int, schema_id int, schema string")


def _assignment(spark):
    return spark.createDataFrame([("ping", 0, None), ("ping", 1, None), ("quiet", 0, None)],
                                 "topic string, partition int, committed_offset bigint")


def test_a_batch_keeps_only_columns_that_it_cannot_derive(spark, monkeypatch):
    kept, frame = [], type(spark.range(0))
    persist = frame.persist

    def watched(df, *level):
        kept.append(set(df.columns))
        return persist(df, *level)

    monkeypatch.setattr(frame, "persist", watched)
    settings = LandingSettings(lake=new_run_dir(spark, "test-kept"))
    land_batch(_log(spark), "run-000000000000", _registry(spark), _assignment(spark), settings)
    assert len(kept) == 3
    assert not set.union(*kept) & {"key", "timestampType", "dt", "hour", "minute", "client_timestamp", "client_dt"}
    row = tt.read_table(spark, settings.table("ping")).where("offset = 7").first()
    assert (row.dt, row.hour, row.minute, row.client_dt) == ("2026-05-10", "20", "00", "2026-05-10")


def test_replayed_batch_lands_once(spark):
    root = new_run_dir(spark, "test-replay")
    settings = LandingSettings(lake=root)
    log, reg, asg = _log(spark), _registry(spark), _assignment(spark)
    first = land_batch(log, "run-000000000000", reg, asg, settings)
    again = land_batch(log, "run-000000000000", reg, asg, settings)
    assert [c.rows for c in first] == [44, 0]
    assert all(c.skipped for c in again)
    table = tt.read_table(spark, settings.table("ping"))
    assert table.count() == 44
    assert table.select("topic", "partition", "offset").distinct().count() == 44
    assert table.where("note IS NULL").count() == 4 and table.where("note = 'none'").count() == 40
    mon = monitoring.read_monitoring(spark, root).collect()
    assert sorted((r.data_tag, r.num_records) for r in mon) == [("ping", 44), ("quiet", 0)]
    assert dict(table.select("dt", "hour", "minute").distinct().first().asDict()) == \
        {"dt": "2026-05-10", "hour": "20", "minute": "00"}


def test_copies_in_a_later_batch_land_once(spark):
    root = new_run_dir(spark, "test-positions")
    settings = LandingSettings(lake=root)
    log, reg, asg = _log(spark), _registry(spark), _assignment(spark)
    land_batch(log.where("offset < 20"), "run-000000000000", reg, asg, settings)
    land_batch(log, "run-000000000001", reg, asg, settings)
    assert tt.read_table(spark, settings.table("ping")).count() == 44


def test_schema_growth_and_conflict(spark):
    table = new_run_dir(spark, "test-evolve")
    log = _log(spark)
    old = RegistrySnapshot.load(_registry(spark, (1,)))
    new = RegistrySnapshot.load(_registry(spark))
    tt.append_batch(ingest_transform(log.where("offset < 10"), old, "ping"), table, "b-0")
    tt.append_batch(ingest_transform(log.where("offset >= 10"), new, "ping"), table, "b-1")
    df = tt.read_table(spark, table)
    assert df.columns[-1] == "note"
    assert df.where("offset < 10 AND note IS NOT NULL").count() == 0
    bad = ingest_transform(log, new, "ping").withColumn("n", F.col("n").cast("string"))
    with pytest.raises(tt.SchemaConflictError):
        tt.append_batch(bad, table, "b-2")
    assert tt.read_table(spark, table).count() == df.count()


def test_uncommitted_files_stay_invisible_and_compaction_keeps_rows(spark):
    table = new_run_dir(spark, "test-visible")
    rows = ingest_transform(_log(spark), RegistrySnapshot.load(_registry(spark)), "ping")
    tt.append_batch(rows.where("offset < 20"), table, "b-0", num_files=3)
    before = sorted(map(tuple, tt.read_table(spark, table).collect()))
    (rows.where("offset >= 20").withColumn(tt.BATCH_COLUMN, F.lit("b-1.partial"))
     .write.mode("append").partitionBy(*tt.PARTITION_COLUMNS, tt.BATCH_COLUMN).parquet(table))
    assert sorted(map(tuple, tt.read_table(spark, table).collect())) == before
    files = tt.partition_files(spark, table).collect()
    assert all(1 <= r.num_files <= min(3, r.num_records) for r in files)
    tt.compact(spark, table)
    assert sorted(map(tuple, tt.read_table(spark, table).collect())) == before
    assert all(r.num_files == 1 for r in tt.partition_files(spark, table).collect())
    ops = [r.operation for r in tt.history(spark, table).orderBy("version").collect()]
    assert ops == ["WRITE", "OPTIMIZE"]


def test_collision_stops_landing(spark):
    from landfall.operators.schemas import SchemaCollisionError

    clash = json.dumps({"type": "record", "name": "H", "fields": [{"name": "Topic", "type": "string"}]})
    reg = spark.createDataFrame([("ping-value", 1, 1, clash)], "subject string, version int, schema_id int, schema string")
    with pytest.raises(SchemaCollisionError):
        land_batch(_log(spark), "x-000000000000", reg, _assignment(spark), LandingSettings(lake=new_run_dir(spark, "c")))


def test_late_lower_offsets_land(spark):
    root = new_run_dir(spark, "test-late")
    settings = LandingSettings(lake=root)
    log, reg, asg = _log(spark), _registry(spark), _assignment(spark)
    land_batch(log.where("offset >= 20"), "run-000000000000", reg, asg, settings)
    land_batch(log.where("offset < 25"), "run-000000000001", reg, asg, settings)
    landed = tt.read_table(spark, settings.table("ping"))
    assert landed.count() == landed.select("partition", "offset").distinct().count() == 44


def test_registry_is_read_anew_for_every_batch(spark):
    root = new_run_dir(spark, "test-registry")
    settings = LandingSettings(lake=root)
    log, asg = _log(spark), _assignment(spark)
    versions = iter([(1,), (1, 2)])
    read = lambda: _registry(spark, next(versions))
    land_batch(log.where("offset < 10"), "run-000000000000", read, asg, settings)
    assert "note" not in tt.read_table(spark, settings.table("ping")).columns
    land_batch(log.where("offset >= 10"), "run-000000000001", read, asg, settings)
    assert "note" in tt.read_table(spark, settings.table("ping")).columns


def test_replay_after_a_lost_report_keeps_the_first_start(spark, monkeypatch):
    root = new_run_dir(spark, "test-report")
    settings = LandingSettings(lake=root)
    args = _log(spark), "run-000000000000", _registry(spark), _assignment(spark), settings
    # Made up for the test: the run stops after the commit, before it reports.
    with monkeypatch.context() as stopped:
        stopped.setattr(monitoring, "report_batch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            land_batch(*args)
    land_batch(*args)
    land_batch(*args)
    rows = monitoring.read_monitoring(spark, root).where("data_tag = 'ping'").collect()
    assert len(rows) == 1 and rows[0].process_start_time <= rows[0].delta_time


def test_nested_fields_and_a_field_called_batch_survive(spark):
    table = new_run_dir(spark, "test-nested")
    place = "'2026-05-10' dt, '20' hour, '00' minute"
    tt.append_batch(spark.sql(f"SELECT 1L offset, 'B7' batch, array(struct('a' AS sku)) lines, {place}"), table, "b-0")
    tt.append_batch(spark.sql(f"SELECT 2L offset, 'B8' batch, array(struct('b' AS sku, 0.5D AS discount)) lines, {place}"),
                    table, "b-1")
    rows = tt.read_table(spark, table).orderBy("offset").collect()
    assert [r.batch for r in rows] == ["B7", "B8"]
    assert [(r.lines[0].sku, r.lines[0].discount) for r in rows] == [("a", None), ("b", 0.5)]


def test_numbers_widen_in_columns_records_and_lists(spark):
    table = new_run_dir(spark, "test-widen")
    place = "'2026-05-10' dt, '20' hour, '00' minute"
    narrow = f"SELECT {{0}}L offset, {{0}} n, CAST(0.5 AS FLOAT) f, array(struct({{0}} AS q)) l, map('k', {{0}}) m, {place}"
    wide = f"SELECT {{0}}L offset, {{0}}L n, 0.1D f, array(struct({{0}}L AS q)) l, map('k', {{0}}L) m, {place}"
    tt.append_batch(spark.sql(narrow.format(1)), table, "b-0")
    tt.append_batch(spark.sql(wide.format(1 << 40)), table, "b-1")
    tt.append_batch(spark.sql(narrow.format(3)), table, "b-2")
    rows = tt.read_table(spark, table)
    assert dict(rows.dtypes)["n"] == "bigint" and dict(rows.dtypes)["l"] == "array<struct<q:bigint>>"
    assert [(r.n, r.f, r.l[0].q, r.m["k"]) for r in rows.orderBy("offset").collect()] == \
        [(1, 0.5, 1, 1), (3, 0.5, 3, 3), (1 << 40, 0.1, 1 << 40, 1 << 40)]
    for other in ("1.5D n", "'x' n", "array(struct('x' AS q)) l"):
        with pytest.raises(tt.SchemaConflictError):
            tt.append_batch(spark.sql(f"SELECT 9L offset, {other}, {place}"), table, "b-3")
    assert tt.read_table(spark, table).count() == 3


def test_undecodable_records_go_to_the_error_table_once(spark, monkeypatch):
    root = new_run_dir(spark, "test-errors")
    settings = LandingSettings(lake=root)
    args = _log(spark), "run-000000000000", _registry(spark), _assignment(spark), settings
    # Made up for the test: the run stops after the errors are written, before the commit.
    with monkeypatch.context() as stopped:
        stopped.setattr(tt, "_write_commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            land_batch(*args)
    land_batch(*args)
    found = {r.offset: (r.topic, r.status, r.schema_id, bytes(r.original_data), r.batch) for r in read_errors(spark, root, "landing").collect()}
    assert found == {101: ("ping", "unknown_schema", 9, b"\x00\x00\x00\x00\x09\x01", args[1]),
                     102: ("ping", "corrupt", 1, b"\x00\x00\x00\x00\x01\x02", args[1]),
                     103: ("ping", "bad_frame", 0x226e223a, b"{\"n\": 1}", args[1])}
    landed = tt.read_table(spark, settings.table("ping")).where("offset > 100")
    assert landed.count() == 3 and landed.where("n IS NOT NULL").count() == 0


def test_a_failing_topic_stops_the_batch(spark, monkeypatch):
    settings = LandingSettings(lake=new_run_dir(spark, "test-failing"))
    args = _log(spark), "run-000000000000", _registry(spark), _assignment(spark), settings
    append = landing.append_batch

    def failing(df, table, *rest, **named):
        return 1 / 0 if table.endswith("quiet") else append(df, table, *rest, **named)

    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    with monkeypatch.context() as stopped:
        stopped.setattr(landing, "append_batch", failing)
        with pytest.raises(ZeroDivisionError):
            land_batch(*args)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached
    assert [c.rows for c in land_batch(*args)] == [44, 0]
    assert tt.read_table(spark, settings.table("ping")).count() == 44


def test_stream_hands_on_the_first_error_and_stops_cleanly(spark):
    root = new_run_dir(spark, "test-trigger")
    _log(spark).write.parquet(f"{root}/source")
    settings, stream = LandingSettings(lake=f"{root}/lake"), envelope_stream(spark, f"{root}/source")
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()

    def unreadable():
        raise OSError("the registry is away")

    failed = start_landing(stream, unreadable, _assignment(spark), settings, f"{root}/checkpoint")
    with pytest.raises(StreamingQueryException, match="the registry is away"):
        failed.query.awaitTermination()
    run = start_landing(stream, _registry(spark), _assignment(spark), settings, f"{root}/checkpoint")
    run_until_drained(run, 46)
    assert not run.query.isActive and run.query.exception() is None and [c.rows for c in run.commits] == [44, 0]
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached
    with pytest.raises(ValueError, match="offset"):
        spark.range(3).write.parquet(f"{root}/other")
        envelope_stream(spark, f"{root}/other")


def test_deleted_rows_are_gone_and_the_others_stay(spark):
    settings = LandingSettings(lake=new_run_dir(spark, "test-delete"))
    land_batch(_log(spark), "run-000000000000", _registry(spark), _assignment(spark), settings)
    table = settings.table("ping")
    before = {tuple(r) for r in tt.read_table(spark, table).collect()}
    for _ in range(2):
        corrections.delete_rows(spark, table, F.col("n") == 7)
        left = tt.read_table(spark, table).collect()
        assert len(left) == 43 and {tuple(r) for r in left} == {r for r in before if r[3] != 7}
    assert tt.read_commits(spark, table).count() == 2


def test_errors_are_repaired_once_their_schema_is_known(spark):
    settings = LandingSettings(lake=new_run_dir(spark, "test-repair"))
    t = datetime(2026, 5, 11, 9, 40, tzinfo=timezone.utc)
    unknown = spark.createDataFrame([(b"k", _frame(2, V2, {"n": i, "extract_client_timestamp": None, "note": "late"}), "ping", 1, i, t, 0)
                                     for i in (200, 201)], ENVELOPE_SCHEMA)
    land_batch(_log(spark).unionAll(unknown), "run-000000000000", _registry(spark, (1,)), _assignment(spark), settings)
    table = settings.table("ping")
    before = {r.offset: r.n for r in tt.read_table(spark, table).collect()}
    assert before[200] is None and len(before) == 46
    for _ in range(2):
        corrections.repair_errors(spark, settings, RegistrySnapshot.load(_registry(spark)))
        rows = tt.read_table(spark, table).collect()
        assert len(rows) == 46 and {r.offset: r.n for r in rows} == before | {200: 200, 201: 201}
        assert {r.offset: r.note for r in rows if r.note} == {200: "late", 201: "late"}
    assert tt.read_commits(spark, table).count() == 2
