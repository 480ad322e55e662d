"""Order-dependent operators against brute force, with blocks small enough to span many."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from landfall.operators import offsets, records

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _log(spark, seed=7):
    rng = random.Random(seed)
    base = datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows = []
    for topic, parts in (("a", 3), ("b", 1)):
        for p in range(parts):
            off = rng.randrange(0, 50)
            t = base
            for _ in range(rng.randrange(30, 120)):
                off += rng.choice([1, 1, 1, 2, 5, 40])
                t += timedelta(seconds=rng.randrange(0, 900))
                ts = t - timedelta(hours=rng.choice([0, 0, 0, 0, 3])) if rng.random() < 0.2 else t
                if rng.random() < 0.03:
                    ts = datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=timezone.utc)
                row = (str(rng.randrange(5)).encode(), b"v", topic, p, off, ts, 0)
                rows.append(row)
                if rng.random() < 0.1:
                    rows.append(row)  # a verbatim copy, as a replayed segment delivers it
    return rows, spark.createDataFrame(rows, SCHEMA)


def _by_partition(rows):
    seen = {}
    for r in rows:
        seen[(r[2], r[3], r[4])] = r
    parts = {}
    for (t, p, o), r in seen.items():
        parts.setdefault((t, p), []).append(r)
    for v in parts.values():
        v.sort(key=lambda r: r[4])
    return parts


def test_rank_lateness_and_gaps_match_brute_force(spark):
    rows, df = _log(spark)
    parts = _by_partition(rows)
    dedup = records.distinct_records(df)
    ranked = {(r.topic, r.partition, r.offset): (r.offset_rank, r.partition_records)
              for r in offsets.with_offset_rank(dedup, block_bits=3).collect()}
    late = {(r.topic, r.partition, r.offset): r.lateness_ms
            for r in offsets.with_lateness(dedup, block_bits=3).collect()}
    gaps = {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing)
            for r in offsets.offset_gaps(df, block_bits=3).collect()}
    want_gaps = set()
    for (t, p), v in parts.items():
        high = None
        for i, r in enumerate(v):
            key = (t, p, r[4])
            assert ranked[key] == (i, len(v))
            own = int(r[5].timestamp() * 1000)
            want = 0 if high is None else max(high - own, 0)
            assert late[key] == want
            high = own if high is None else max(high, own)
            if i and r[4] - v[i - 1][4] > 1:
                want_gaps.add((t, p, v[i - 1][4] + 1, r[4] - 1, r[4] - v[i - 1][4] - 1))
    assert gaps == want_gaps


def test_split_by_rank(spark):
    rows, df = _log(spark, seed=11)
    parts = _by_partition(rows)
    split = {(r.topic, r.partition, r.offset): r.part
             for r in offsets.split_by_rank(df, 3).collect()}
    for (t, p), v in parts.items():
        n = len(v)
        for i, r in enumerate(v):
            assert n * split[(t, p, r[4])] // 3 <= i < n * (split[(t, p, r[4])] + 1) // 3 or n < 3



def test_start_latest_reads_only_arrivals(spark):
    rows, df = _log(spark, seed=3)
    halves = offsets.split_by_rank(df, 2)
    first = halves.where("part = 0").drop("part")
    later = halves.where("part = 1").drop("part")
    got = offsets.start_latest(first, later).count()
    assert got == later.count()


def test_start_time_is_utc_in_any_session_zone(spark):
    log = spark.sql("SELECT 't' topic, 0 partition, id offset, timestamp_seconds(1778371200 + (id - 2) * 3600) timestamp, "
                    "CAST(null AS binary) key, CAST(null AS binary) value, 0 timestampType FROM range(12)")
    assignment = spark.createDataFrame([("t", 0, None)], "topic string, partition int, committed_offset bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for own in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", own)
            got = offsets.start_by_time(log, assignment, "2026-05-10 00:00:00").agg({"offset": "min"}).first()[0]
            assert got == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
