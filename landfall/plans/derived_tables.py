"""Tables derived from landed topic tables and kept up to date with every landed batch.

A batch touches some parts of a derived table: the days or the user buckets of
its rows. These parts are computed anew from the topic tables and replace the old
ones. A record that arrives late, a repeated one and a batch that runs again
therefore need no treatment of their own. Pass an update to ``start_landing`` as ``after_batch``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import activity
from landfall.plans.landing import LandingSettings
from landfall.sinks.topic_table import CommitInfo, batch_rows, path_exists, read_table

# Topics of the daily summary: what their rows count as, and the field that tells repeats.
ACTIVITY_TOPICS = {"web.pageview": ("page_views", "event_id"), "web.click": ("clicks", "event_id"), "shop.order": ("orders", "order_id")}
USER_DAY_SCHEMA = "user_id long, dt string, page_views long, clicks long, orders long, first_seen timestamp, last_seen timestamp"

PROFILE_TOPIC = "user.signup"
PROFILE_DETAILS = ["email_domain", "country", "marketing_opt_in", "referral_code"]
PROFILE_SCHEMA = ("user_id long, valid_from timestamp, valid_to timestamp, email_domain string, country string, "
                  "marketing_opt_in boolean, referral_code string")
USER_BUCKETS = 32
# Tasks, and so files, that write one part of a derived table.
FILES_PER_PART = 4


def _replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Write ``rows`` in place of the parts of the table that they belong to."""
    spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != part]), F.lit(FILES_PER_PART))
    (rows.repartition(part, spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def user_days_path(settings: LandingSettings) -> str:
    return f"{settings.lake.rstrip('/')}/derived/user_days"


def update_user_days(spark: SparkSession, settings: LandingSettings, commits: dict[str, CommitInfo]) -> None:
    """Bring the summary of users' days up to date with one landed batch."""
    topics = [t for t in ACTIVITY_TOPICS if t in commits]
    touched = [batch_rows(spark, settings.table(t), commits[t]).select("dt") for t in topics if commits[t].rows]
    if not touched:
        return
    days = [r["dt"] for r in reduce(DataFrame.union, touched).distinct().collect()]

    def events(topic: str) -> DataFrame:
        kind, repeated = ACTIVITY_TOPICS[topic]
        return read_table(spark, settings.table(topic)).where(F.col("dt").isin(days)).select(
            "user_id", "dt", "kafka_ingest_time", F.lit(kind).alias("kind"), F.col(repeated).cast("string").alias("id"))

    _replace_parts(activity.user_days(reduce(DataFrame.unionByName, map(events, topics))), user_days_path(settings), "dt")


def read_user_days(spark: SparkSession, settings: LandingSettings) -> DataFrame:
    """One row per user and day with activity."""
    return _read(spark, user_days_path(settings), USER_DAY_SCHEMA)


def profiles_path(settings: LandingSettings) -> str:
    return f"{settings.lake.rstrip('/')}/derived/user_profiles"


def _bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("user_id").cast("long")), F.lit(USER_BUCKETS)).cast("int")


def update_profiles(spark: SparkSession, settings: LandingSettings, commits: dict[str, CommitInfo]) -> None:
    """Bring the history of users' sign-up details up to date with one landed batch."""
    commit = commits.get(PROFILE_TOPIC)
    if commit is None or not commit.rows:
        return
    table = settings.table(PROFILE_TOPIC)
    buckets = [r["b"] for r in batch_rows(spark, table, commit).select(_bucket().alias("b")).distinct().collect()]
    rows = read_table(spark, table).where(_bucket().isin(buckets))
    _replace_parts(activity.periods(rows, PROFILE_DETAILS).withColumn("bucket", _bucket()), profiles_path(settings), "bucket")


def read_profiles(spark: SparkSession, settings: LandingSettings) -> DataFrame:
    """One row per user and period in which the sign-up details stayed the same."""
    return _read(spark, profiles_path(settings), PROFILE_SCHEMA)
