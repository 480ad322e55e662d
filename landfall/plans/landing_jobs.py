"""Jobs that land tables: the landing stream, table writes and reads, re-landing.

Each run writes under a fresh folder below the session's lake root (see
``landfall.session``) and returns what it landed, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import offsets
from landfall.operators.decode import RegistrySnapshot
from landfall.operators.records import ENVELOPE_COLUMNS, assign_partitions, distinct_records
from landfall.plans.decoding import LANDED_COLUMNS
from landfall.plans.landing import LandingSettings, assigned_topics, land_batch
from landfall.plans.transform import ingest_transform
from landfall.session import new_run_dir
from landfall.sinks import monitoring
from landfall.sinks.errors import ERROR_COLUMNS, read_errors
from landfall.sinks.topic_table import (
    append_batch,
    compact,
    partition_files,
    read_commits,
    read_table,
)
from landfall.sources.tables import read_assignment, read_envelope, read_registry, table_path
from landfall.streaming.landing import (
    assigned_partitions,
    batch_cap,
    broker_options,
    broker_stream,
    envelope_stream,
    run_until_drained,
    start_landing,
)


# These jobs land logs whose half hours fit into one file per topic.
FILES_PER_FOLDER = 1


def _paths(base: str) -> tuple[str, str, str]:
    return (table_path(base, "broker_records"), table_path(base, "schema_registry"),
            table_path(base, "partition_assignment"))


def land_stream(spark: SparkSession, source: str, registry: DataFrame | Callable[[], DataFrame], assignment: DataFrame,
                settings: LandingSettings, checkpoint: str, available_now: bool = True,
                trigger: str = "30 minutes", max_files_per_trigger: int | None = None,
                after_topic=None, after_batch=None):
    """Run the landing stream over a Parquet source until the input is drained."""
    stream = envelope_stream(spark, source, max_files_per_trigger)
    run = start_landing(stream, registry, assignment, settings, checkpoint, trigger=trigger,
                        available_now=available_now, after_topic=after_topic, after_batch=after_batch)
    if available_now:
        run.query.awaitTermination()
        return run
    present = spark.read.schema(stream.schema).parquet(source).count()
    return run_until_drained(run, present)


def landed_tables(spark: SparkSession, settings: LandingSettings, topics: list[str]) -> DataFrame:
    """Union of the topic tables' common columns, committed batches only."""
    out = None
    for topic in topics:
        try:
            t = read_table(spark, settings.table(topic))
        except FileNotFoundError:
            continue
        if "extract_client_timestamp" not in t.columns:
            t = t.withColumn("extract_client_timestamp", F.lit(None).cast("string"))
        t = t.select(*LANDED_COLUMNS)
        out = t if out is None else out.unionByName(t)
    if out is None:
        raise FileNotFoundError("no topic table was landed")
    return out


def landed_history(spark: SparkSession, settings: LandingSettings, topics: list[str]) -> DataFrame:
    """Every commit to the topic tables with its rows, beside the rows that the monitoring table reports for its batch."""
    logs = [read_commits(spark, settings.table(topic)).select(F.lit(topic).alias("topic"), "*") for topic in topics]
    monitored = monitoring.read_monitoring(spark, settings.lake).select(
        F.col("data_tag").alias("topic"), "batch", F.col("num_records").alias("monitored_records"))
    return (reduce(DataFrame.unionByName, logs).join(monitored, ["topic", "batch"], "left").select(
        "topic", "version", "operation", F.substring_index("batch", "-", -1).cast("long").alias("batch_id"),
        F.col("operationMetrics")["numOutputRows"].cast("long").alias("num_records"), "monitored_records"))


def _stream_run(spark: SparkSession, base: str, name: str, **kwargs):
    source, registry_path, assignment_path = _paths(base)
    root = new_run_dir(spark, name)
    settings = LandingSettings(lake=f"{root}/lake/production", num_files=FILES_PER_FOLDER)
    assignment = read_assignment(spark, assignment_path)
    run = land_stream(spark, source, lambda: read_registry(spark, registry_path), assignment, settings, f"{root}/checkpoint", **kwargs)
    return settings, assigned_topics(assignment), run


def landed_stream(spark: SparkSession, base: str, name: str) -> tuple[LandingSettings, list[str]]:
    """Lands the whole log; returns where, and the assigned topics."""
    return _stream_run(spark, base, name)[:2]


def stream_landed_tables(spark: SparkSession, base: str) -> DataFrame:
    """The whole landing job as a stream; returns every landed row, read back."""
    settings, topics, _ = _stream_run(spark, base, "ingest_stream")
    return landed_tables(spark, settings, topics)


def stream_monitoring_rows(spark: SparkSession, base: str) -> DataFrame:
    """Monitoring rows the landing stream leaves behind, one per assigned topic and batch."""
    settings, _, _ = _stream_run(spark, base, "landing_monitoring")
    return monitoring.read_monitoring(spark, settings.lake).select(
        "data_tag", "num_records", "process_start_time", "delta_time")


def triggered_counts(spark: SparkSession, base: str, available_now: bool = False) -> DataFrame:
    """Rows landed per topic by a stream with a 30-minute trigger, or by one that drains the log once."""
    settings, _, _ = _stream_run(spark, base, "micro_batch_trigger", available_now=available_now)
    return (monitoring.read_monitoring(spark, settings.lake).groupBy(F.col("data_tag").alias("topic"))
            .agg(F.sum("num_records").alias("num_records")))


def landed_from_committed(spark: SparkSession, base: str, fail_on_data_loss: bool = True) -> DataFrame:
    """Land assigned partitions from their committed offsets, failing on data loss when configured."""
    source, registry_path, assignment_path = _paths(base)
    records = read_envelope(spark, source)
    assignment = read_assignment(spark, assignment_path)
    offsets.check_data_loss(records, assignment, fail_on_data_loss)
    # A committed offset below the first retained one already reads from the first.
    batch = offsets.start_committed(records, assignment, default="latest").select(*ENVELOPE_COLUMNS)
    root = new_run_dir(spark, "ingest_from_committed")
    settings = LandingSettings(lake=f"{root}/lake/production", num_files=FILES_PER_FOLDER)
    land_batch(batch, "committed-000000000000", read_registry(spark, registry_path), assignment, settings)
    return landed_tables(spark, settings, assigned_topics(assignment))


def reland(spark: SparkSession, records: DataFrame, registry: DataFrame, assignment: DataFrame,
           settings: LandingSettings, day: str, key: str) -> None:
    """Re-land one UTC day of every assigned topic, replacing only that day's partitions.

    The day's visible batches are superseded by one new batch holding every
    record stamped on that day, wherever it sits in the log.
    """
    from landfall.functions.timecols import ingest_date
    from landfall.sinks.topic_table import replace_days

    day_records = records.where(ingest_date("timestamp") == F.lit(day))
    snapshot = RegistrySnapshot.load(registry)
    rows = distinct_records(assign_partitions(day_records, assignment))
    for topic in assigned_topics(assignment):
        landed = ingest_transform(rows, snapshot, topic, None, settings.bucket_minutes, dedup=False)
        commit = replace_days(landed, settings.table(topic), [day], key, settings.num_files)
        monitoring.report_batch(spark, settings.lake, topic, key, commit.rows, commit.timestamp,
                                commit.timestamp)


def relanded_day(spark: SparkSession, base: str, day: str = "2026-05-10") -> DataFrame:
    """Land the log, then re-land one day; returns that day's rows afterwards."""
    settings, topics, _ = _stream_run(spark, base, "reland_day")
    source, registry_path, assignment_path = _paths(base)
    reland(spark, read_envelope(spark, source), read_registry(spark, registry_path),
           read_assignment(spark, assignment_path), settings, day, f"reland-{day}")
    return landed_tables(spark, settings, topics).where(F.col("dt") == day)


def capped_file_layout(spark: SparkSession, base: str, num_files: int = 5) -> DataFrame:
    """Write web.pageview's rows as one batch; rows and files per partition directory."""
    from landfall.plans.decoding import pageview_rows

    root = new_run_dir(spark, "control_parallelism")
    table = f"{root}/lake/production/data/web.pageview"
    commit = append_batch(pageview_rows(spark, base), table, "batch-000000000000", num_files)
    return partition_files(spark, table, commit.data_batch)


def replayed_append(spark: SparkSession, base: str) -> DataFrame:
    """Append web.click's rows as batch 0 of one run, then again; the table holds them once."""
    from landfall.plans.decoding import click_rows

    root = new_run_dir(spark, "replay_safe_append")
    table = f"{root}/lake/production/data/web.click"
    rows = click_rows(spark, base)
    first = append_batch(rows, table, "run-a-000000000000")
    second = append_batch(rows, table, "run-a-000000000000")
    if not second.skipped or first.version != second.version:
        raise AssertionError("the replayed batch was committed again")
    return read_table(spark, table)


def one_hour_read(spark: SparkSession, base: str, day: str = "2026-05-10", hour: str = "20") -> DataFrame:
    """Land the log, then read one hour of web.click back with its declared schema."""
    settings, _, _ = _stream_run(spark, base, "topic_table_read")
    t = read_table(spark, settings.table("web.click"))
    return t.where((F.col("dt") == day) & (F.col("hour") == hour))


def streamed_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The broker log read as a stream with the fixed envelope schema, every row kept."""
    source, _, _ = _paths(base)
    root = new_run_dir(spark, "stream_source")
    stream = envelope_stream(spark, source)
    q = (stream.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    from landfall.sources.tables import ENVELOPE_SCHEMA

    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/out")


def quarantine_errors(spark: SparkSession, base: str) -> DataFrame:
    """Land the log; returns the records that the landing batches could not decode, bytes unchanged."""
    settings, _, _ = _stream_run(spark, base, "decode_error_quarantine")
    return read_errors(spark, settings.lake, settings.job).select(*ERROR_COLUMNS)


def compacted_key_table(spark: SparkSession, base: str) -> DataFrame:
    """The compacted view of the log, maintained as a key table merged once per batch."""
    from landfall.sinks.key_table import merge_batch, read_view

    source, _, _ = _paths(base)
    root = new_run_dir(spark, "latest_value_per_key")
    merge_batch(spark, f"{root}/keys", read_envelope(spark, source), "batch-0")
    return read_view(spark, f"{root}/keys")


def broker_connection(spark: SparkSession, base: str, bootstrap_servers: str = "broker:9093",
                      group_id_prefix: str = "landing") -> DataFrame:
    """Source options for the live broker, with the assignment built from the assignment table.

    Building the stream needs the Kafka connector; the options are returned so
    a deployment can check them. Credentials are supplied by the caller.
    """
    _, _, assignment_path = _paths(base)
    options = broker_options(bootstrap_servers, assigned_partitions(read_assignment(spark, assignment_path)),
                             group_id_prefix, max_offsets_per_trigger=batch_cap())
    try:
        broker_stream(spark, options)
        available = True
    except AnalysisException:
        available = False
    rows = sorted(options.items()) + [("connector_available", str(available).lower())]
    return spark.createDataFrame(rows, "option string, value string")


def compact_and_report(spark: SparkSession, table: str) -> DataFrame:
    """Compact a topic table into one file per partition directory; rows and files after."""
    compact(spark, table)
    return partition_files(spark, table)


def landed_from_committed_lenient(spark: SparkSession, base: str) -> DataFrame:
    """``landed_from_committed`` with failing on data loss switched off: lost partitions start at their first offset."""
    return landed_from_committed(spark, base, fail_on_data_loss=False)
