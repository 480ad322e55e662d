"""One landing batch: every assigned topic decoded and appended to its table.

The same function serves the stream (called from ``foreachBatch``) and batch
re-landing. For each assigned topic, all at the same time, it appends the topic's
rows as one replay-safe batch, records a commit and writes one monitoring row,
empty topics included. Records that cannot be decoded land without payload, and
their bytes go to the error table. Records already landed by earlier batches of the same run
(verbatim copies delivered again) are skipped; the per-partition positions each
commit records tell which records can be copies.
"""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.timecols import ingest_date
from landfall.operators.decode import RegistrySnapshot
from landfall.operators.joins import bounded_broadcast
from landfall.operators.records import RECORD_KEY, assign_partitions, distinct_records
from landfall.operators.schemas import EVENT_TIME_FIELD, check_landable
from landfall.plans.transform import decoded_rows, with_event_times
from landfall.sinks import monitoring
from landfall.sinks.errors import append_errors
from landfall.sinks.topic_table import CommitInfo, append_batch, read_table, table_state

POSITIONS_PARAMETER = "endOffsets"
STARTED_PARAMETER = "processStartTime"
# Topics whose Spark jobs run at the same time.
CONCURRENT_TOPICS = 16


@dataclass
class LandingSettings:
    """Where and how the landing job writes.

    ``lake`` holds ``data/<topic>`` tables, ``monitoring/spark`` and, under the
    name of the ``job``, ``exception_case``.
    """

    lake: str
    bucket_minutes: int = 30
    num_files: int = 5
    event_time_field: str = EVENT_TIME_FIELD
    job: str = "landing"

    def table(self, topic: str) -> str:
        return f"{self.lake.rstrip('/')}/data/{topic}"


def batch_key(run_id: str, batch_id: int) -> str:
    """Identity of a micro-batch: the run (tied to the checkpoint) and the batch number."""
    return f"{run_id}-{int(batch_id):012d}"


def _skip_landed(rows: DataFrame, table: str, positions: dict[str, int]) -> DataFrame:
    """``rows`` without the records that the table already holds.

    Offsets above the highest one landed in their partition are new. Lower ones
    may be copies, or records that arrive late; only those are looked up, in the
    days that they fall in, since copies carry the same broker time.
    """
    spark = rows.sparkSession
    pos = spark.createDataFrame([(int(p), int(o)) for p, o in positions.items()],
                                "partition int, _landed bigint")
    marked = rows.join(bounded_broadcast(pos), "partition", "left")
    below = F.coalesce(F.col("offset") <= F.col("_landed"), F.lit(False))
    days = [r["d"] for r in marked.where(below).select(ingest_date("timestamp").alias("d")).distinct().collect()]
    if not days:
        return rows
    landed = (read_table(spark, table).where(F.col("dt").isin(days))
              .select(F.col("partition").alias("_partition"), F.col("offset").alias("_offset")))
    known = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
    return (marked.where(~below).unionByName(marked.where(below).join(landed, known, "left_anti"))
            .drop("_landed"))


def assigned_topics(assignment: DataFrame) -> list[str]:
    """Assigned topic names; the assignment is a small configuration table."""
    return sorted(r["topic"] for r in assignment.select("topic").distinct().collect())


def land_batch(batch: DataFrame, key: str, registry: DataFrame | Callable[[], DataFrame], assignment: DataFrame,
               settings: LandingSettings,
               after_topic: Callable[[str, CommitInfo], None] | None = None) -> list[CommitInfo]:
    """Land one batch of envelope records; safe to run again with the same ``key``.

    All topics are landed at the same time. When one fails, those that have not
    started yet are left out, and its error is raised after the others have ended.

    A stream passes ``registry`` as a function that reads it anew, because a
    DataFrame keeps the list of files it was made with.
    """
    snapshot = RegistrySnapshot.load(registry() if callable(registry) else registry)
    topics = assigned_topics(assignment)
    for topic in topics:
        reader = snapshot.reader(topic)
        if reader is not None:
            check_landable(reader, topic)

    landed = assign_partitions(batch, assignment).select(*RECORD_KEY, "value", "timestamp")
    rows = distinct_records(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        offsets: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
        for r in rows.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect():
            offsets[r["topic"]][str(r["partition"])] = r["first"], r["last"]
        land = inheritable_thread_target(batch.sparkSession)(
            lambda topic: _land_topic(rows.where(F.col("topic") == topic), topic, key, offsets[topic], snapshot, settings))
        with ThreadPoolExecutor(max(1, min(len(topics), CONCURRENT_TOPICS))) as pool:
            running = {pool.submit(land, topic): topic for topic in topics}
            try:
                for done in as_completed(running):
                    commit = done.result()
                    if after_topic is not None:
                        after_topic(running[done], commit)
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise
        return [done.result() for done in running]
    finally:
        rows.unpersist()


def _land_topic(rows: DataFrame, topic: str, key: str, offsets: dict[str, tuple[int, int]], snapshot: RegistrySnapshot,
                settings: LandingSettings) -> CommitInfo:
    """Append one topic's records of a batch to its table, its errors to the error table, and report both.

    ``offsets`` has the first and last offset of every partition in the batch.
    """
    spark, started, table = rows.sparkSession, datetime.now(timezone.utc), settings.table(topic)
    state = table_state(spark, table, key)
    commit = state.done
    if commit is None:
        landed = json.loads(state.previous.get(POSITIONS_PARAMETER, "{}"))
        if any(first <= landed.get(partition, -1) for partition, (first, _) in offsets.items()):
            rows = _skip_landed(rows, table, landed)
        positions = landed | {p: max(last, landed.get(p, last)) for p, (_, last) in offsets.items()}
        # Time columns are cheap to derive, so only what was decoded is kept between the two writes.
        decoded = decoded_rows(rows, snapshot, topic, dedup=False, with_errors=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if offsets:
                errors = decoded.where(F.col("_error").isNotNull()).select(
                    "partition", "offset", "kafka_ingest_time", "_error.*", F.lit(key).alias("batch"))
                append_errors(errors, settings.lake, settings.job, topic)
            landing = with_event_times(decoded.drop("_error"), settings.bucket_minutes, settings.event_time_field)
            commit = append_batch(landing, table, key, settings.num_files, state=state, extra_parameters={
                POSITIONS_PARAMETER: json.dumps(positions, sort_keys=True), STARTED_PARAMETER: started.isoformat()})
        finally:
            decoded.unpersist()
    # A batch that was committed before reports the start of the run that wrote it.
    started = datetime.fromisoformat((commit.parameters or {}).get(STARTED_PARAMETER, started.isoformat()))
    monitoring.report_batch(spark, settings.lake, topic, key, commit.rows, started, commit.timestamp, commit.skipped)
    return commit
