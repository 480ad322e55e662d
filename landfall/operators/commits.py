"""Reports over the commit history of landed tables.

The history has one row per table version: operation, its parameters and its
metrics as text maps. The newest commit is the highest version, whatever the
timestamps say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.timecols import utc_date_string

# Trigger slots of the landing job: 30-minute intervals aligned to the epoch.
SLOT_SECONDS = 30 * 60
# Two appends with equal metrics this close together are a retried batch.
RETRY_WINDOW_SECONDS = 300


def metric(name: str, column: str = "operationMetrics") -> Column:
    """A metric as a 64-bit integer; NULL when absent or not an integer."""
    return F.try_element_at(F.col(column), F.lit(name)).try_cast("bigint")


def is_append() -> Column:
    """The landing job's own commits: WRITE in Append mode."""
    return (F.col("operation") == "WRITE") & \
        (F.try_element_at(F.col("operationParameters"), F.lit("mode")) == "Append")


def table_name(path: Column | str = "table_path") -> Column:
    """Last segment of a table path, which names the topic."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(F.regexp_replace(p, "/+$", ""), "/"), -1)


def last_commit(history: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` highest-version commits of each table."""
    w = Window.partitionBy("table_path").orderBy(F.col("version").desc())
    return (history.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
            .select("table_path", "version", "timestamp", "operation", "operationMetrics"))


def commit_metrics(history: DataFrame, process_start: Column) -> DataFrame:
    """Monitoring rows from each table's newest commit."""
    return (last_commit(history, 1)
            .select(table_name().alias("data_tag"),
                    metric("numOutputRows").alias("num_records"),
                    F.date_trunc("second", process_start).alias("process_start_time"),
                    F.col("timestamp").alias("delta_time")))


def writer_attribution(history: DataFrame) -> DataFrame:
    """Newest commit from any writer against the newest append of the landing job."""
    append_version = F.when(is_append(), F.col("version"))
    return (history.groupBy("table_path")
            .agg(F.max("version").alias("newest_version"),
                 F.max_by("operation", "version").alias("newest_operation"),
                 F.max(append_version).alias("append_version"),
                 F.max_by(metric("numOutputRows"), append_version).alias("append_rows"))
            .withColumn("same_commit", F.col("newest_version") == F.col("append_version")))


def retried_batch_commits(history: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Consecutive appends with equal metrics committed within ``window_seconds``."""
    appends = history.where(is_append()).select(
        "table_path", "version", "timestamp",
        F.array_sort(F.map_entries("operationMetrics")).alias("_metrics"),
        metric("numOutputRows").alias("rows"))
    nxt = appends.select("table_path", (F.col("version") - 1).alias("version"),
                         F.col("version").alias("retry_version"),
                         F.col("timestamp").alias("_retry_ts"), F.col("_metrics").alias("_retry_metrics"))
    gap = F.abs(F.unix_micros("_retry_ts") - F.unix_micros("timestamp"))
    return (appends.join(nxt, ["table_path", "version"])
            .where((F.col("_metrics") == F.col("_retry_metrics"))
                   & (gap <= F.lit(window_seconds * 1_000_000)))
            .select("table_path", "version", "retry_version", "rows"))


def commit_history_daily(history: DataFrame) -> DataFrame:
    """Commits and rows written per table, UTC day and operation."""
    return (history.groupBy("table_path", utc_date_string("timestamp").alias("day"), "operation")
            .agg(F.count("*").alias("commits"), F.sum(metric("numOutputRows")).alias("output_rows")))


def missed_trigger_slots(history: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Trigger slots between a table's first and last append that hold no append.

    Version 0 (table creation) is not an append of the job. The slot range per
    table grows with its time span, not with its data.
    """
    slot_micros = slot_seconds * 1_000_000
    appends = history.where(is_append() & (F.col("version") != 0)).select(
        "table_path", F.floor(F.unix_micros("timestamp") / F.lit(slot_micros)).alias("slot"))
    present = appends.dropDuplicates()
    spans = appends.groupBy("table_path").agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    every = spans.select("table_path", F.explode(F.sequence("lo", "hi")).alias("slot"))
    return (every.join(present, ["table_path", "slot"], "left_anti")
            .select("table_path", F.timestamp_micros(F.col("slot") * F.lit(slot_micros)).alias("slot_start")))
