"""The landing job as a Structured Streaming query.

Source: the broker (``format("kafka")`` with assigned partitions) in
production, or a folder of envelope-shaped Parquet files. Each micro-batch runs
``land_batch`` from ``foreachBatch``; offsets are checkpointed by Spark, and the
batch key combines the query id (kept in the checkpoint) with the batch number,
so a restart resumes where it stopped, a re-run batch rewrites only itself, and
a new checkpoint never overwrites older data.
"""

from __future__ import annotations

import json
import os
import threading
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.landing import LandingSettings, assigned_topics, batch_key, land_batch
from landfall.sinks.topic_table import CommitInfo
from landfall.sources.tables import ENVELOPE_SCHEMA, check_columns

# A 30-minute trigger, 30,000 records/s at most.
TRIGGER_MINUTES = 30
DEFAULT_TRIGGER = f"{TRIGGER_MINUTES} minutes"
DEFAULT_MAX_RECORDS_PER_SECOND = 30_000


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope records from a Parquet file or folder, as a stream with the fixed schema.

    Existing files are checked against the envelope schema first, so a file with
    other columns is rejected instead of read as NULLs.
    """
    check_columns(spark.read.option("mergeSchema", "true").parquet(path).schema, ENVELOPE_SCHEMA, path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def assigned_partitions(assignment: DataFrame) -> dict[str, list[int]]:
    """Partitions by topic, from the assignment table, which has one row per partition."""
    rows = assignment.groupBy("topic").agg(F.sort_array(F.collect_set("partition")).alias("partitions")).collect()
    return {r["topic"]: list(r["partitions"]) for r in rows}


def broker_options(bootstrap_servers: str, assignment: dict[str, list[int]], group_id_prefix: str,
                   starting_offsets: str = "latest", min_partitions: int = 200,
                   max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True,
                   extra_options: dict[str, str] | None = None) -> dict[str, str]:
    """Source options for assigned partitions over TLS with fetch tuning.

    ``extra_options`` carries connector settings such as ``kafka.ssl.*``
    credentials, which callers supply.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": "SSL",
        "assign": json.dumps(assignment, sort_keys=True),
        "groupIdPrefix": group_id_prefix,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
        "minPartitions": str(int(min_partitions)),
        "kafka.fetch.min.bytes": str(1 << 20),
        "kafka.fetch.max.wait.ms": "10000",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return options | (extra_options or {})


def broker_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The live broker as a stream; needs the Spark Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load()


def batch_cap(records_per_second: int = DEFAULT_MAX_RECORDS_PER_SECOND,
              trigger_seconds: int = TRIGGER_MINUTES * 60) -> int:
    """Records one micro-batch may read: the rate times the trigger interval."""
    return int(records_per_second) * int(trigger_seconds)


@dataclass
class LandingRun:
    """A started landing query and the batch keys it landed."""

    query: object
    batches: list[str] = field(default_factory=list)
    commits: list[CommitInfo] = field(default_factory=list)


def start_landing(stream: DataFrame, registry: DataFrame | Callable[[], DataFrame], assignment: DataFrame,
                  settings: LandingSettings, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                  available_now: bool = False,
                  after_topic: Callable[[str, CommitInfo], None] | None = None,
                  after_batch: Callable[[dict[str, CommitInfo]], None] | None = None) -> LandingRun:
    """Start the landing query; each micro-batch is landed by ``land_batch``.

    ``after_batch`` gets every topic's commit once all are landed, to update tables
    derived from them. When it fails, the batch runs again and so does ``after_batch``.

    ``trigger`` is a processing-time interval; ``available_now`` instead drains
    what is available and stops. An error in a batch stops the query and is
    raised by ``awaitTermination``; each batch's cached rows are released when
    it ends.
    """
    identity = threading.Event()
    holder: dict[str, str] = {}
    run = LandingRun(query=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        identity.wait()
        key = batch_key(holder["id"], batch_id)
        commits = land_batch(batch, key, registry, assignment, settings, after_topic)
        if after_batch is not None:
            after_batch(dict(zip(assigned_topics(assignment), commits, strict=True)))
        run.commits.extend(commits)
        run.batches.append(key)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    holder["id"] = str(query.id)
    identity.set()
    run.query = query
    return run


def land_from_broker(spark: SparkSession, environment: str, lake: str, bootstrap_servers: str,
                     registry: DataFrame | Callable[[], DataFrame], assignment: DataFrame, checkpoint: str,
                     group_id_prefix: str = "landing", trigger_minutes: int = TRIGGER_MINUTES,
                     records_per_second: int = DEFAULT_MAX_RECORDS_PER_SECOND, fail_on_data_loss: bool = True,
                     kafka_options: dict[str, str] | None = None,
                     after_batch: Callable[[dict[str, CommitInfo]], None] | None = None) -> LandingRun:
    """Start the landing job of one environment (``production``, ``staging``, ...) on the live broker.

    Reads the assigned partitions, at most ``records_per_second`` times the
    trigger interval in a batch, and writes below ``lake/environment``. With
    ``fail_on_data_loss`` the query fails when the broker no longer holds offsets
    that it still has to read.
    """
    options = broker_options(bootstrap_servers, assigned_partitions(assignment), group_id_prefix,
                             max_offsets_per_trigger=batch_cap(records_per_second, trigger_minutes * 60),
                             fail_on_data_loss=fail_on_data_loss, extra_options=kafka_options)
    return start_landing(broker_stream(spark, options), registry, assignment,
                         LandingSettings(lake=f"{lake.rstrip('/')}/{environment}"), checkpoint,
                         trigger=f"{trigger_minutes} minutes", after_batch=after_batch)


def run_until_drained(run: LandingRun, expected_rows: int, stop: bool = True) -> LandingRun:
    """Wait until the query has read ``expected_rows`` input rows, then stop it cleanly.

    Works with any trigger: with a long processing-time trigger the first batch
    reads what is available and the query then idles until its next slot, so
    progress, not idleness, tells when the input is consumed. Spark keeps only
    the newest progress reports, so rows are remembered by batch. A batch error
    is raised as soon as the query stops on it.
    """
    q = run.query
    read: dict[int, int] = {}
    try:
        while q.isActive and sum(read.values()) < expected_rows:
            q.awaitTermination(1)
            for progress in q.recentProgress:
                number = progress["batchId"]
                read[number] = max(read.get(number, 0), progress["numInputRows"] or 0)
        if q.exception() is not None:
            raise q.exception()
    finally:
        if stop:
            q.stop()
    return run
