"""Corrections of landed topic tables: deleting rows, and repairing rows whose payload could not be decoded.

Both rewrite only the days that hold affected rows, in one commit per table, so
readers see a table before or after its correction. The replaced files are no
longer read, but stay on storage until its retention removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.decode import RegistrySnapshot, decoded_event
from landfall.plans.landing import LandingSettings, assigned_topics
from landfall.plans.landing_jobs import FILES_PER_FOLDER, land_stream, landed_stream, landed_tables
from landfall.plans.transform import decoded_rows, with_event_times
from landfall.session import cut_lineage, new_run_dir
from landfall.sinks.errors import read_errors
from landfall.sinks.topic_table import merge_schema, read_table, replace_days, table_schema
from landfall.sources.tables import read_assignment, read_registry, table_path

LOAD_TEST_ACCOUNT = 900_000_000_000_000_001


def delete_rows(spark: SparkSession, table: str, chosen: Column, num_files: int = 5) -> None:
    """Delete the rows of a topic table for which ``chosen`` is true; rows for which it is NULL stay."""
    rows, gone = read_table(spark, table), F.coalesce(chosen, F.lit(False))
    days = [r["dt"] for r in rows.where(gone).select("dt").distinct().collect()]
    if days:
        replace_days(rows.where(F.col("dt").isin(days) & ~gone), table, days, f"delete-{uuid.uuid4().hex}", num_files)


def purged_account(spark: SparkSession, base: str, account: int = LOAD_TEST_ACCOUNT) -> DataFrame:
    """Land the log, then delete an account's rows from every topic table; rows removed and kept per topic and day."""
    settings, topics = landed_stream(spark, base, "purge_account")

    def counts(name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            read_table(spark, settings.table(t)).groupBy(F.lit(t).alias("topic"), "dt").agg(F.count(F.lit(1)).alias(name)) for t in topics])

    before = cut_lineage(spark, counts("before"))
    for topic in topics:
        if "user_id" in table_schema(spark, settings.table(topic)).names:
            delete_rows(spark, settings.table(topic), F.col("user_id") == account, settings.num_files)
    both = before.unionByName(counts("kept"), allowMissingColumns=True).groupBy("topic", "dt").agg(
        F.sum("before").alias("before"), F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"))
    return both.select("topic", "dt", (F.col("before") - F.col("kept")).alias("removed"), "kept")


def repair_errors(spark: SparkSession, settings: LandingSettings, snapshot: RegistrySnapshot) -> None:
    """Decode the records in the error table again and fill in the rows of those that can be read now.

    A repair of the same records is not repeated.
    """
    errors = read_errors(spark, settings.lake, settings.job)
    for topic in sorted(r["topic"] for r in errors.select("topic").distinct().collect()):
        table = settings.table(topic)
        records = errors.where(F.col("topic") == topic).select(
            "topic", "partition", "offset", F.col("original_data").alias("value"), F.col("kafka_ingest_time").alias("timestamp"))
        readable = decoded_rows(records, snapshot, topic, dedup=False, with_errors=True).where(F.col("_error").isNull()).drop("_error")
        decoded = with_event_times(readable, settings.bucket_minutes, settings.event_time_field).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            found = decoded.agg(F.collect_set("dt").alias("days"), F.count(F.lit(1)).alias("rows"),
                                F.bit_xor(F.xxhash64("partition", "offset")).alias("hash")).first()
            if not found["rows"]:
                continue
            key = ["partition", "offset"]
            landed = read_table(spark, table, schema=merge_schema(table_schema(spark, table), decoded.schema)).where(
                F.col("dt").isin(found["days"]))
            repaired = (landed.join(decoded.select(*key), key, "left_anti")
                        .unionByName(decoded.join(landed.select(*key), key, "left_semi"), allowMissingColumns=True))
            replace_days(repaired, table, sorted(found["days"]), f"repair-{found['rows']}-{found['hash'] & (1 << 64) - 1:x}", settings.num_files)
        finally:
            decoded.unpersist()


def repaired_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Land a log with an old registry, then repair its errors with a later one; every error and what became of it."""
    assignment = read_assignment(spark, table_path(base, "partition_assignment"))
    root = new_run_dir(spark, "repair_quarantined")
    settings = LandingSettings(lake=f"{root}/lake/production", num_files=FILES_PER_FOLDER)
    land_stream(spark, table_path(base, "broker_records_later"), read_registry(spark, table_path(base, "schema_registry")), assignment,
                settings, f"{root}/checkpoint")
    snapshot = RegistrySnapshot.load(read_registry(spark, table_path(base, "schema_registry_later")))
    repair_errors(spark, settings, snapshot)
    errors = read_errors(spark, settings.lake, settings.job).select(
        "topic", "partition", "offset", "schema_id", (decoded_event("topic", "original_data", snapshot)["status"] == "ok").alias("repaired"))
    rows = landed_tables(spark, settings, assigned_topics(assignment)).select(
        "topic", "partition", "offset", "extract_client_timestamp", "client_timestamp")
    times = [F.when(F.col("repaired"), F.col(c)).alias(c) for c in ("extract_client_timestamp", "client_timestamp")]
    return errors.join(rows, ["topic", "partition", "offset"], "left").select("topic", "partition", "offset", "schema_id", "repaired", *times)
