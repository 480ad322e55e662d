"""Monitoring rows: one per topic table write.

Rows live under ``<lake>/monitoring/spark/<UTC start date>/<topic>`` (plain
folder names, not key=value). A row carries the batch key it reports on, and a
batch already reported is not reported again, so a retried batch leaves one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sinks.topic_table import path_exists

MONITORING_SCHEMA = T.StructType([
    T.StructField("data_tag", T.StringType(), False),
    T.StructField("num_records", T.LongType(), True),
    T.StructField("process_start_time", T.TimestampType(), True),
    T.StructField("delta_time", T.TimestampType(), True),
    T.StructField("batch", T.StringType(), True),
])


def monitoring_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/monitoring/spark"


def monitoring_path(lake: str, run_date: str, topic: str) -> str:
    return f"{monitoring_root(lake)}/{run_date}/{topic}"


def append_rows(spark: SparkSession, lake: str, rows: DataFrame, run_date: str) -> None:
    """Append monitoring rows (``MONITORING_SCHEMA``) under each row's topic folder.

    The rows are few (one per table); each topic folder gets one small file.
    """
    for topic in [r["data_tag"] for r in rows.select("data_tag").distinct().collect()]:
        (rows.where(F.col("data_tag") == topic).coalesce(1)
         .write.mode("append").parquet(monitoring_path(lake, run_date, topic)))


def report_batch(spark: SparkSession, lake: str, topic: str, batch: str, num_records: int,
                 process_start: datetime, delta_time: datetime, replayed: bool = True) -> bool:
    """Write the monitoring row of one topic write unless that batch is already reported.

    Only a ``replayed`` batch can have been reported before.
    """
    start = process_start.replace(microsecond=0)
    path = monitoring_path(lake, start.strftime("%Y-%m-%d"), topic)
    if replayed and path_exists(spark, path):
        seen = spark.read.schema(MONITORING_SCHEMA).parquet(path).where(F.col("batch") == batch).limit(1)
        if seen.count() > 0:
            return False
    row = spark.createDataFrame([(topic, int(num_records), start, delta_time, batch)], MONITORING_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(path)
    return True


def read_monitoring(spark: SparkSession, lake: str) -> DataFrame:
    """All monitoring rows with ``run_date``, the dated folder they were written under."""
    root = monitoring_root(lake)
    if not path_exists(spark, root):
        return spark.createDataFrame([], MONITORING_SCHEMA).withColumn("run_date", F.lit(None).cast("string"))
    df = spark.read.schema(MONITORING_SCHEMA).parquet(f"{root}/*/*")
    run_date = F.regexp_extract(F.col("_metadata.file_path"), r"/monitoring/spark/([^/]+)/[^/]+/[^/]+$", 1)
    return df.withColumn("run_date", run_date)
