"""Jobs over the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import schemas
from landfall.sources.tables import read_registry, table_path


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return read_registry(spark, table_path(base, "schema_registry"))


def newest_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Each subject's newest version: the reader schema of its topic."""
    return schemas.latest_schema(_registry(spark, base))


NEWEST_SCHEMAS_SQL = """SELECT regexp_replace(subject, '-value$', '') AS topic, subject, version, schema_id, schema
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_registry)
WHERE rn = 1"""


def name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Schema versions that clash with landed columns or lack the event-time field."""
    return schemas.payload_name_collisions(_registry(spark, base))


def version_compatibility(spark: SparkSession, base: str) -> DataFrame:
    """Whether each schema version can read data of the version before it."""
    return schemas.schema_compatibility(_registry(spark, base))
