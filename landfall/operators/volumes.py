"""Checks on what has landed: usual volumes, agreement with the log, and filled columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.joins import semi_join_small
from landfall.operators.records import PARTITION_KEY, RECORD_KEY

HISTORY_DAYS = 7
SLOT = ["topic", "dt", "hour", "minute"]


def unusual_volumes(counts: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Records of every slot beside the mean of the same time of day over the ``days`` before, silent slots included.

    ``counts`` has one row per slot with records (``topic``, ``dt``, ``hour``,
    ``minute``, ``num_records``). Days on which a topic had nothing at all do not
    count for its mean, which is NULL when no day is left. Days before 1970 mean that no time was set.
    """
    counts = counts.where(F.col("dt") >= "1970-01-01")
    following = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_add(F.to_date("dt"), n).cast("string")))
    active = (counts.select("topic", "dt").distinct().select("topic", following.alias("dt"))
              .groupBy("topic", "dt").agg(F.count(F.lit(1)).alias("_days")))
    before = (counts.select("topic", following.alias("dt"), "hour", "minute", "num_records")
              .groupBy(*SLOT).agg(F.sum("num_records").alias("_total")))
    newest = counts.agg(F.max(F.concat_ws(" ", "dt", "hour", "minute"))).scalar()
    return (counts.join(before, SLOT, "full").join(active, ["topic", "dt"], "left")
            .where(F.col("num_records").isNotNull() | (F.concat_ws(" ", "dt", "hour", "minute") <= newest))
            .select(*SLOT, F.coalesce("num_records", F.lit(0)).cast("long").alias("num_records"),
                    F.when(F.col("_days") > 0, F.coalesce("_total", F.lit(0)) / F.col("_days")).alias("usual_records")))


def reconciled(landed: DataFrame, log: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per assigned partition, the records that are landed, in the log, or both.

    ``not_landed_below`` counts records of the log that have not landed although
    a higher offset has: a consumer that goes on after that offset never reads them.
    """
    def marked(rows: DataFrame, where: str) -> DataFrame:
        return semi_join_small(rows.select(*RECORD_KEY), assignment, PARTITION_KEY).withColumn("where", F.lit(where))

    records = (marked(landed, "landed").unionByName(marked(log, "log")).groupBy(*RECORD_KEY)
               .agg(F.bool_or(F.col("where") == "landed").alias("landed"), F.bool_or(F.col("where") == "log").alias("log")))
    highest = records.where("landed").groupBy(*PARTITION_KEY).agg(F.max("offset").alias("highest"))
    return (records.join(F.broadcast(highest), PARTITION_KEY, "left").groupBy(*PARTITION_KEY)
            .agg(F.count_if(F.col("landed") & F.col("log")).alias("in_both"), F.count_if(~F.col("log")).alias("landed_only"),
                 F.count_if(~F.col("landed")).alias("not_landed"),
                 F.count_if(~F.col("landed") & (F.col("offset") < F.col("highest"))).alias("not_landed_below")))


def column_profile(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per day and column of one topic table: records, values, and different values (NULL for nested columns)."""
    nested = {f.name for f in table.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))}

    def of_day(column: str) -> list:
        different = F.lit(None).cast("long") if column in nested else F.count_distinct(F.col(f"`{column}`"))
        return [F.count(F.col(f"`{column}`")).alias(f"n_{column}"), different.alias(f"d_{column}")]

    by_day = table.groupBy("topic", "dt").agg(F.count(F.lit(1)).alias("records"), *reduce(list.__add__, map(of_day, columns), []))
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`n_{c}`").alias("non_null"),
                                        F.col(f"`d_{c}`").alias("distinct_values")) for c in columns]))
    return by_day.select("topic", "dt", "records", rows.alias("c")).select(
        "topic", "dt", "c.column_name", "records", "c.non_null", "c.distinct_values")
