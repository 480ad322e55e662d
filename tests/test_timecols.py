import datetime as dt

from pyspark.sql import functions as F

from landfall.functions import timecols, wire


def _instants(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t bigint") \
        .select(F.timestamp_micros("t").alias("ts"))


def test_minute_buckets(spark):
    cases = {30: {0: "00", 29: "00", 30: "30", 59: "30"}, 15: {14: "00", 15: "15", 59: "45"},
             7: {6: "00", 7: "07", 55: "49", 59: "56"}, 1: {5: "05", 59: "59"},
             60: {0: "00", 59: "00"}, 90: {45: "00"}}
    for width, table in cases.items():
        micros = [(3 * 3600 + m * 60) * 1_000_000 for m in table]
        got = [r[0] for r in _instants(spark, micros).select(timecols.minute_bucket("ts", width)).collect()]
        assert got == list(table.values()), width


def test_every_minute_against_formula(spark):
    micros = [m * 60 * 1_000_000 for m in range(60)]
    for width in (1, 7, 13, 30, 59, 60):
        got = [r[0] for r in _instants(spark, micros).select(timecols.minute_bucket("ts", width)).collect()]
        assert got == [f"{m // width * width:02d}" for m in range(60)]


def test_partition_values_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = _instants(spark, [-1000, 0, 1_746_000_000_000_000])
        got = df.select(timecols.ingest_date("ts"), timecols.ingest_hour("ts"),
                        timecols.minute_bucket("ts", 30)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in got] == [("1969-12-31", "23", "30"), ("1970-01-01", "00", "00"),
                                       ("2025-04-30", "08", "00")]


def test_null_time_gives_null(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp")
    r = df.select(timecols.ingest_date("ts"), timecols.ingest_hour("ts"), timecols.minute_bucket("ts")).first()
    assert tuple(r) == (None, None, None)


def test_client_timestamp_pattern(spark):
    ok = {"2024-03-05T10:20:30": dt.datetime(2024, 3, 5, 10, 20, 30),
          "2026-02-28T23:59:59": dt.datetime(2026, 2, 28, 23, 59, 59)}
    bad = ["2024-03-05T10:20:30.123", "2024-03-05T10:20:30Z", "2024-03-05T10:20:30+08:00",
           "2024-03-05 10:20:30", "2024-02-30T00:00:00", "2024-03-05T24:00:00", "2024-03-05T10:20:60",
           "junk", "", None, "2024-3-5T1:2:3", " 2024-03-05T10:20:30", "2024-03-05T10:20:30 ",
           "２０２４-03-05T10:20:30", "undefined", "NaN", "0"]
    rows = [(k,) for k in ok] + [(b,) for b in bad]
    df = spark.createDataFrame(rows, "s string").select(
        "s", timecols.client_timestamp("s").alias("t"), timecols.client_date("s").alias("d"))
    got = {r["s"]: (r["t"], r["d"]) for r in df.collect()}
    for k, v in ok.items():
        assert got[k][0].replace(tzinfo=None) == v
        assert got[k][1] == k[:10]
    for b in bad:
        assert got[b] == (None, None), b


def test_wire_header_fields(spark):
    rows = [(None,), (b"",), (b"\x00",), (b"\x00\x00\x00\x00\x66",), (b"\x00\x00\x00\x00\x66\x02\x04",),
            (b"{\"a\": 1}",), (b"\x01\xff\xff\xff\xff\x00",)]
    df = spark.createDataFrame(rows, "v binary").select(
        wire.magic_byte("v"), wire.schema_id("v"), wire.datum("v"))
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (None, None, None)
    assert got[1] == (None, None, bytearray(b""))
    assert got[2] == (0, None, bytearray(b""))
    assert got[3] == (0, 102, bytearray(b""))
    assert got[4] == (0, 102, bytearray(b"\x02\x04"))
    assert got[5][0] == 123 and got[5][1] is not None
    assert got[6] == (1, 4294967295, bytearray(b"\x00"))


def test_a_trailing_line_break_is_no_time(spark):
    from landfall.functions.timecols import client_timestamp

    df = spark.createDataFrame([("2026-05-10T20:00:00\n",), ("2026-05-10T20:00:00",)], "s string")
    assert [r[0] is None for r in df.select(client_timestamp("s")).collect()] == [True, False]
