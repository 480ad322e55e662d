"""Reports on landed events: visits, page views before orders, sales, crashes, and checks on the topic tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro_schemas import top_level_fields
from landfall.operators import activity, volumes
from landfall.operators.decode import RegistrySnapshot
from landfall.plans import decoding, log_reports
from landfall.plans.landing_jobs import landed_stream
from landfall.sinks.topic_table import read_table
from landfall.sources.tables import read_assignment, read_envelope, read_registry, table_path


def pageview_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each user's landed page views grouped into visits."""
    return activity.visits(decoding.deduplicated_pageviews(spark, base))


def pages_before_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every landed order with the last page its user viewed before it."""
    orders = decoding.order_rows(spark, base).where(F.col("order_id").isNotNull()).select(
        "partition", "offset", "order_id", "user_id", "amount", "kafka_ingest_time")
    return activity.last_view_before(orders, decoding.deduplicated_pageviews(spark, base)).select(
        "partition", "offset", "order_id", "user_id", "amount", F.col("kafka_ingest_time").alias("order_time"),
        F.col("view.event_id").alias("pageview_event_id"), "view.url", F.col("view.time").alias("pageview_time"))


def daily_item_sales(spark: SparkSession, base: str) -> DataFrame:
    """How much of each article was sold per day and currency, and for how much."""
    return activity.item_sales(decoding.order_rows(spark, base))


def crashes_by_stack(spark: SparkSession, base: str) -> DataFrame:
    """Crash reports grouped by stack trace."""
    return activity.crash_groups(decoding.crash_rows(spark, base))


def slot_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Records of every topic and half hour beside what is usual at that time."""
    return volumes.unusual_volumes(log_reports.partition_counts(spark, base))


def landed_against_log(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic tables compared with what the broker holds later."""
    settings, topics = landed_stream(spark, base, "landing_reconciliation")
    landed = reduce(DataFrame.unionByName, [read_table(spark, settings.table(t)).select("topic", "partition", "offset") for t in topics])
    return volumes.reconciled(landed, read_envelope(spark, table_path(base, "broker_records_later")),
                              read_assignment(spark, table_path(base, "partition_assignment")))


def landed_columns(spark: SparkSession, base: str) -> DataFrame:
    """How far every payload column of the landed topic tables is filled, per day."""
    settings, topics = landed_stream(spark, base, "landed_column_profile")
    snapshot = RegistrySnapshot.load(read_registry(spark, table_path(base, "schema_registry")))
    return reduce(DataFrame.unionByName, [
        volumes.column_profile(read_table(spark, settings.table(t)), top_level_fields(snapshot.reader(t))) for t in topics])
