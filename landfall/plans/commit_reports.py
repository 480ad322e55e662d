"""Jobs over the commit history of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import commits
from landfall.sinks import monitoring
from landfall.session import new_run_dir
from landfall.sources.tables import read_commits, table_path

# Process start the monitoring jobs report when run as a check of the history.
PROCESS_START = "2026-05-18 00:05:09.734"


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_commits(spark, table_path(base, "table_commits"))


def _start(text: str):
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ss.SSSX")


def newest_commits(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """Each table's ``n`` newest commits."""
    return commits.last_commit(_history(spark, base), n)


NEWEST_COMMITS_SQL = """SELECT table_path, version, timestamp, operation, operationMetrics FROM (
    SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY version DESC) AS rn FROM table_commits)
WHERE rn = 1"""


def commit_monitoring_rows(spark: SparkSession, base: str, process_start: str = PROCESS_START) -> DataFrame:
    """Monitoring rows built from each table's newest commit."""
    return commits.commit_metrics(_history(spark, base), _start(process_start))


COMMIT_MONITORING_ROWS_SQL = """SELECT regexp_extract(table_path, '[^/]+$') AS data_tag,
    TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT) AS num_records,
    TIMESTAMPTZ '2026-05-18 00:05:09+00' AS process_start_time, timestamp AS delta_time
FROM (SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY version DESC) AS rn FROM table_commits)
WHERE rn = 1"""


def appended_monitoring(spark: SparkSession, base: str, process_start: str = PROCESS_START) -> DataFrame:
    """Append the monitoring rows under dated topic folders, then read all folders back."""
    lake = new_run_dir(spark, "monitoring")
    rows = commits.commit_metrics(_history(spark, base), _start(process_start)) \
        .withColumn("batch", F.lit(None).cast("string"))
    run_date = process_start[:10]
    monitoring.append_rows(spark, lake, rows.select(*[f.name for f in monitoring.MONITORING_SCHEMA.fields]),
                           run_date)
    return monitoring.read_monitoring(spark, lake).select(
        "run_date", "data_tag", "num_records", "process_start_time", "delta_time")


def append_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Newest commit from any writer against the landing job's newest append."""
    return commits.writer_attribution(_history(spark, base))


_APPEND = "operation = 'WRITE' AND operationParameters['mode'] = 'Append'"
APPEND_ATTRIBUTION_SQL = f"""SELECT table_path, max(version) AS newest_version,
    arg_max(operation, version) AS newest_operation,
    max(version) FILTER (WHERE {_APPEND}) AS append_version,
    arg_max(TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT), version) FILTER (WHERE {_APPEND}) AS append_rows,
    max(version) = max(version) FILTER (WHERE {_APPEND}) AS same_commit
FROM table_commits GROUP BY table_path"""


def retried_appends(spark: SparkSession, base: str) -> DataFrame:
    """Appends committed twice because a batch was retried."""
    return commits.retried_batch_commits(_history(spark, base))


RETRIED_APPENDS_SQL = f"""WITH a AS (SELECT table_path, version, timestamp, list_sort(map_entries(operationMetrics)) AS m,
    TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT) AS rows FROM table_commits WHERE {_APPEND})
SELECT x.table_path, x.version, y.version AS retry_version, x.rows
FROM a x JOIN a y ON x.table_path = y.table_path AND y.version = x.version + 1
WHERE x.m = y.m AND abs(epoch_us(y.timestamp) - epoch_us(x.timestamp)) <= 300000000"""


def daily_commit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Commits and rows written per table, UTC day and operation."""
    return commits.commit_history_daily(_history(spark, base))


DAILY_COMMIT_SUMMARY_SQL = """SELECT table_path, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, operation,
    count(*) AS commits, sum(TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT)) AS output_rows
FROM table_commits GROUP BY ALL"""


def missed_slots(spark: SparkSession, base: str) -> DataFrame:
    """30-minute trigger slots without an append, per table."""
    return commits.missed_trigger_slots(_history(spark, base))


MISSED_SLOTS_SQL = f"""WITH a AS (SELECT DISTINCT table_path, epoch_us(timestamp) // 1800000000 AS slot
    FROM table_commits WHERE {_APPEND} AND version <> 0),
s AS (SELECT table_path, min(slot) AS lo, max(slot) AS hi FROM a GROUP BY table_path),
g AS (SELECT table_path, unnest(range(lo, hi + 1)) AS slot FROM s)
SELECT g.table_path, to_timestamp(g.slot * 1800) AS slot_start FROM g
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.table_path = g.table_path AND a.slot = g.slot)"""
