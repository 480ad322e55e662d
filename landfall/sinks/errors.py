"""Error table: records whose payload could not be decoded, with their original bytes.

Rows live under ``<lake>/exception_case/<job>/schema_error``, in one folder per
topic. A landing batch writes them before it commits its topic rows, so none is
lost; a batch that runs again may write a record twice, and readers see it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.sinks.topic_table import path_exists

ERROR_SCHEMA = ("partition int, offset long, kafka_ingest_time timestamp, schema_id long, status string, original_data binary, "
                "batch string, topic string")
ERROR_COLUMNS = ["topic", "partition", "offset", "kafka_ingest_time", "schema_id", "status", "original_data"]


def errors_path(lake: str, job: str) -> str:
    return f"{lake.rstrip('/')}/exception_case/{job}/schema_error"


def append_errors(errors: DataFrame, lake: str, job: str, topic: str) -> None:
    """Append one topic's errors; topics may be written at the same time."""
    errors.drop("topic").write.mode("append").parquet(f"{errors_path(lake, job)}/topic={topic}")


def read_errors(spark: SparkSession, lake: str, job: str) -> DataFrame:
    """All errors, each record once, with the batch that landed it."""
    path = errors_path(lake, job)
    if not path_exists(spark, path):
        return spark.createDataFrame([], ERROR_SCHEMA).select(*ERROR_COLUMNS, "batch")
    return spark.read.schema(ERROR_SCHEMA).parquet(path).dropDuplicates(["topic", "partition", "offset"]).select(*ERROR_COLUMNS, "batch")
