"""Batch reads of the broker log and the side tables the landing job uses.

The envelope schema is fixed and declared, never inferred: files whose columns
do not match it are rejected before any work is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Record envelope as a broker consumer delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("subject", T.StringType(), True),
    T.StructField("version", T.IntegerType(), True),
    T.StructField("schema_id", T.IntegerType(), True),
    T.StructField("schema", T.StringType(), True),
])

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("committed_offset", T.LongType(), True),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise when ``found`` lacks a column of ``expected`` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    extra = sorted(set(have) - {f.name for f in expected.fields})
    if extra:
        problems.append("unexpected " + ", ".join(extra))
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """The broker log as a batch DataFrame with the declared envelope schema."""
    check_columns(spark.read.parquet(path).schema, ENVELOPE_SCHEMA, path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Registered payload schemas: one row per subject version."""
    return spark.read.parquet(path).select(*[f.name for f in REGISTRY_SCHEMA.fields])


def read_assignment(spark: SparkSession, path: str) -> DataFrame:
    """Assigned topic-partitions and the committed position of each."""
    return spark.read.parquet(path).select(*[f.name for f in ASSIGNMENT_SCHEMA.fields])


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Commit history of landed tables, one row per table version."""
    return spark.read.parquet(path)
