"""Time-partitioned topic tables with replay-safe appends and a commit log.

Layout of a table at ``path``::

    path/dt=yyyy-MM-dd/hour=HH/minute=MM/landing_batch=<batch key>/part-*.parquet
    path/_commits/part-*.parquet          one row per commit

Every write names a batch key. Each attempt to write a batch puts its files
under its own ``landing_batch=<key>.<attempt>`` folders (a plain append), and a commit
row naming the batch key and the attempt is added once the data is in place.
Readers only see attempts that have a commit row, so a batch is visible all at
once or not at all, a batch that failed part-way leaves only invisible files,
and writing a committed batch again is skipped. A rewrite (compaction,
re-landing a day) swaps old files for new ones in a single commit. Spark skips
``_commits`` when it lists the table.

The table schema grows: new payload fields become columns, also inside nested
records (files written earlier read NULL there), dropped fields stay, and a
column may widen from int to long or from float to double (earlier files read as
the wider type). Any other change of type fails the append before anything is written.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.joins import bounded_broadcast

PARTITION_COLUMNS = ["dt", "hour", "minute"]
# Names the write attempt in folder names; reserved, so that payloads may have a field called batch.
BATCH_COLUMN = "landing_batch"
COMMITS_DIR = "_commits"
# Files written per table partition directory by one batch, at most.
DEFAULT_NUM_FILES = 5

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("operationMetrics", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("batch", T.StringType(), False),
    T.StructField("data_batch", T.StringType(), False),
    T.StructField("removed_batches", T.ArrayType(T.StringType()), True),
    T.StructField("table_schema", T.StringType(), True),
])


class SchemaConflictError(ValueError):
    """An append would change the type of an existing table column."""


@dataclass
class TableState:
    """What the commit log says before a batch is written.

    ``version`` is the newest one (-1 for none), ``done`` the commit that the
    batch already has, and ``previous`` holds the parameters of the newest commit
    that an earlier batch of the same run made.
    """
    version: int
    schema: T.StructType | None
    done: CommitInfo | None
    previous: dict[str, str]


@dataclass
class CommitInfo:
    version: int
    batch: str
    rows: int
    timestamp: datetime
    skipped: bool = False
    data_batch: str | None = None
    parameters: dict | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def commits_path(table: str) -> str:
    return f"{table.rstrip('/')}/{COMMITS_DIR}"


def read_commits(spark: SparkSession, table: str) -> DataFrame:
    """The table's commit log (empty when the table has no commits yet)."""
    path = commits_path(table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def history(spark: SparkSession, table: str) -> DataFrame:
    """Commit history in the usual table-history shape, with the table path."""
    return read_commits(spark, table).select(
        F.lit(table).alias("table_path"), "version", "timestamp", "operation",
        "operationParameters", "operationMetrics")


def table_state(spark: SparkSession, table: str, batch: str = "") -> TableState:
    """The table's state before ``batch``, from one reading of the commit log.

    Batches of one run share all of their key up to the last hyphen and are numbered in order after it.
    """
    run = batch.rpartition("-")[0] + "-"
    own = F.when(F.col("batch") == batch, F.col("version"))
    earlier = F.when(F.col("batch").startswith(run) & (F.col("batch") < batch), F.col("batch"))
    found = read_commits(spark, table).agg(
        F.max("version").alias("version"), F.max_by("table_schema", "version").alias("schema"),
        F.max_by(F.struct("version", "timestamp", "operationMetrics", "data_batch", "operationParameters"), own).alias("done"),
        F.max_by("operationParameters", earlier).alias("previous")).first()
    done = found["done"] and CommitInfo(
        int(found["done"]["version"]), batch, int((found["done"]["operationMetrics"] or {}).get("numOutputRows", 0)),
        found["done"]["timestamp"], skipped=True, data_batch=found["done"]["data_batch"], parameters=found["done"]["operationParameters"])
    return TableState(-1 if found["version"] is None else int(found["version"]),
                      T.StructType.fromJson(json.loads(found["schema"])) if found["schema"] else None, done, found["previous"] or {})


def table_schema(spark: SparkSession, table: str) -> T.StructType | None:
    """Declared schema of the table (data and partition columns), from its newest commit."""
    return table_state(spark, table).schema


# Types that a column may change between; both read as the second one.
WIDENED = [(T.IntegerType(), T.LongType()), (T.FloatType(), T.DoubleType())]


def _merged_type(old: T.DataType, new: T.DataType) -> T.DataType | None:
    """A type that holds both, which may differ in the width of numbers and the fields of nested records; None on a conflict."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        have, come = ({f.name: f.dataType for f in t.fields} for t in (old, new))
        merged = {n: _merged_type(t, come[n]) if n in come else t for n, t in have.items()}
        merged |= {n: t for n, t in come.items() if n not in have}
        return None if None in merged.values() else T.StructType([T.StructField(n, t) for n, t in merged.items()])
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        item = _merged_type(old.elementType, new.elementType)
        return item and T.ArrayType(item)
    if isinstance(old, T.MapType) and isinstance(new, T.MapType) and old.keyType == new.keyType:
        value = _merged_type(old.valueType, new.valueType)
        return value and T.MapType(old.keyType, value)
    for narrow, wide in WIDENED:
        if {old, new} == {narrow, wide}:
            return wide
    return old if old == new or isinstance(new, T.NullType) else None


def merge_schema(current: T.StructType | None, incoming: T.StructType) -> T.StructType:
    """Table schema after appending ``incoming``: old columns first, new ones after.

    Raises ``SchemaConflictError`` when a column exists with another type.
    """
    if current is None:
        return incoming
    have = {f.name: f for f in current.fields}
    merged = {f.name: _merged_type(have[f.name].dataType, f.dataType) for f in incoming.fields if f.name in have}
    conflicts = [f"{f.name}: {have[f.name].dataType.simpleString()} -> {f.dataType.simpleString()}"
                 for f in incoming.fields if f.name in have and merged[f.name] is None]
    if conflicts:
        raise SchemaConflictError("column type change refused: " + "; ".join(conflicts))
    added = [f for f in incoming.fields if f.name not in have]
    return T.StructType([T.StructField(f.name, merged.get(f.name, f.dataType)) for f in current.fields] + added)


def _write_commit(spark: SparkSession, table: str, version: int, operation: str,
                  parameters: dict, metrics: dict, batch: str, data_batch: str,
                  removed: list[str] | None, schema: T.StructType) -> datetime:
    now = datetime.now(timezone.utc)
    values = (version, now.isoformat(), operation, {k: str(v) for k, v in parameters.items()},
              {k: str(v) for k, v in metrics.items()}, batch, data_batch, removed, schema.json())
    # A row made of literals needs no Python worker, which would take longer than writing it.
    row = F.from_json(F.lit(json.dumps(dict(zip(COMMIT_SCHEMA.names, values, strict=True)))), COMMIT_SCHEMA)
    spark.range(0, 1, 1, 1).select(row.alias("row")).select("row.*").write.mode("append").parquet(commits_path(table))
    return now


def _ordered_for_write(df: DataFrame, num_files: int, tasks: int | None = None) -> DataFrame:
    """One shuffle, to ``tasks`` or the session's usual number, that caps files per partition directory at ``num_files``.

    Rows go to tasks by (dt, hour, minute, hash of offset mod ``num_files``), so
    a directory that holds most of a batch is written by that many tasks, and
    each task writes one file per directory it holds. A single task needs no shuffle.
    """
    if tasks == 1:
        return df.coalesce(1)
    key = F.col("offset") if "offset" in df.columns else F.monotonically_increasing_id()
    parts = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *PARTITION_COLUMNS, F.pmod(F.xxhash64(key), F.lit(num_files)))


def _write_attempt(df: DataFrame, table: str, batch: str, repartition: bool = True,
                   num_files: int = DEFAULT_NUM_FILES, tasks: int | None = None) -> tuple[str, int]:
    """Write ``df`` under a fresh attempt of ``batch``; returns the attempt and its row count.

    The files stay invisible until a commit row names the attempt, so the
    faster file committer that moves task output straight into place is safe.
    """
    attempt = f"{batch}.{uuid.uuid4().hex[:12]}"
    observed = Observation(f"write_{uuid.uuid4().hex}")
    out = _ordered_for_write(df, num_files, tasks) if repartition else df
    (out.observe(observed, F.count(F.lit(1)).alias("rows"))
     .withColumn(BATCH_COLUMN, F.lit(attempt))
     .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy(*PARTITION_COLUMNS, BATCH_COLUMN).parquet(table))
    return attempt, int(observed.get.get("rows", 0) or 0)


def append_batch(df: DataFrame, table: str, batch: str, num_files: int = DEFAULT_NUM_FILES,
                 operation: str = "WRITE", extra_parameters: dict | None = None, state: TableState | None = None,
                 tasks: int | None = None) -> CommitInfo:
    """Append ``df`` to ``table`` as batch ``batch``; idempotent per batch key.

    A batch that already has a commit is not written again. Otherwise a new
    attempt is written and committed; files of an earlier, failed attempt were
    never committed and stay invisible, so a retry after a failure anywhere in
    between ends in the same table as a single run. ``state`` saves reading the
    commit log again. ``tasks`` limits the tasks that write; one is fastest for a
    few thousand rows.
    """
    spark = df.sparkSession
    state = state or table_state(spark, table, batch)
    if state.done is not None:
        return state.done
    merged = merge_schema(state.schema, df.schema)
    attempt, rows = _write_attempt(df, table, batch, True, num_files, tasks)
    params = {"mode": "Append", "partitionBy": json.dumps(PARTITION_COLUMNS), "batch": batch} | (extra_parameters or {})
    version = state.version + 1
    ts = _write_commit(spark, table, version, operation, params, {"numOutputRows": rows}, batch, attempt, None, merged)
    return CommitInfo(version, batch, rows, ts, data_batch=attempt, parameters=params)


def _removed(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Superseded data: whole batches, and single days of batches ("<dt>|<batch>")."""
    entries = commits.select(F.explode_outer("removed_batches").alias("_e")).dropna()
    parts = F.split("_e", r"\|")
    whole = entries.where(~F.col("_e").contains("|")).select(F.col("_e").alias(BATCH_COLUMN))
    days = entries.where(F.col("_e").contains("|")).select(
        parts[0].alias("dt"), parts[1].alias(BATCH_COLUMN))
    return whole, days


def visible_batches(spark: SparkSession, table: str) -> DataFrame:
    """Batch keys readers may see: committed, and not wholly replaced by a later rewrite."""
    commits = read_commits(spark, table)
    whole, _ = _removed(commits)
    return commits.select(F.col("data_batch").alias(BATCH_COLUMN)).join(whole, BATCH_COLUMN, "left_anti").distinct()


def _visible(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    commits = read_commits(spark, table)
    _, days = _removed(commits)
    df = df.join(bounded_broadcast(visible_batches(spark, table)), BATCH_COLUMN, "left_semi")
    return df.join(bounded_broadcast(days), ["dt", BATCH_COLUMN], "left_anti")


def _raw(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    data_cols = [f for f in schema.fields if f.name not in PARTITION_COLUMNS]
    read_schema = T.StructType(data_cols + [T.StructField(c, T.StringType(), True)
                                            for c in PARTITION_COLUMNS + [BATCH_COLUMN]])
    return spark.read.schema(read_schema).option("basePath", table).parquet(table)


def batch_rows(spark: SparkSession, table: str, commit: CommitInfo) -> DataFrame:
    """The rows that one committed batch wrote, also where a later rewrite has replaced its files."""
    return _raw(spark, table, table_schema(spark, table)).where(F.col(BATCH_COLUMN) == commit.data_batch).drop(BATCH_COLUMN)


def read_table(spark: SparkSession, table: str, with_batch: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """Read a topic table with its declared schema, showing only committed batches.

    ``schema`` is one that the table's may grow into (see ``merge_schema``); its new fields read NULL.

    Partition columns stay STRING ('00' stays '00'). Filters on dt, hour and
    minute prune directories, and the committed-batch filter is a broadcast
    semi-join on the batch partition column, which dynamic partition pruning
    turns into a directory filter as well.
    """
    schema = schema or table_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no committed data in table {table}")
    df = _visible(spark, table, _raw(spark, table, schema))
    cols = [f.name for f in schema.fields] + ([BATCH_COLUMN] if with_batch else [])
    return df.select(*cols)


def partition_files(spark: SparkSession, table: str, batch: str | None = None) -> DataFrame:
    """Per visible partition directory: rows and data files (optionally of one batch)."""
    df = _with_file(spark, table)
    if batch is not None:
        df = df.where(F.col(BATCH_COLUMN) == batch)
    return (df.groupBy(*PARTITION_COLUMNS)
            .agg(F.count("*").alias("num_records"),
                 F.countDistinct("_file").cast("int").alias("num_files")))


def _with_file(spark: SparkSession, table: str) -> DataFrame:
    raw = _raw(spark, table, table_schema(spark, table)).select(
        *PARTITION_COLUMNS, BATCH_COLUMN, F.col("_metadata.file_path").alias("_file"))
    return _visible(spark, table, raw)


def compact(spark: SparkSession, table: str) -> CommitInfo:
    """Rewrite the visible data into one file per partition directory, in one commit.

    The new files form a new batch; the OPTIMIZE commit lists the batches it
    replaces, so readers switch from the old files to the new ones at once.
    Old files stay on storage until a vacuum removes them.
    """
    schema = table_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no committed data in table {table}")
    # Exactly the batches listed here are copied and replaced; one that lands meanwhile stays as it is.
    before = [r[BATCH_COLUMN] for r in visible_batches(spark, table).collect()]
    files_before = _with_file(spark, table).select("_file").distinct().count()
    batch = f"optimize-{uuid.uuid4().hex}"
    data = (read_table(spark, table, with_batch=True)
            .join(spark.createDataFrame([(b,) for b in before], f"{BATCH_COLUMN} string"), BATCH_COLUMN, "left_semi")
            .drop(BATCH_COLUMN))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    attempt, rows = _write_attempt(data.repartition(parts, *[F.col(c) for c in PARTITION_COLUMNS]),
                                   table, batch, repartition=False)
    version = table_state(spark, table).version + 1
    added = _count_batch_files(spark, table, attempt)
    ts = _write_commit(spark, table, version, "OPTIMIZE", {"batch": batch},
                       {"numRemovedFiles": files_before, "numAddedFiles": added,
                        "numOutputRows": rows},
                       batch, attempt, before, schema)
    return CommitInfo(version, batch, rows, ts, data_batch=attempt)


def _count_batch_files(spark: SparkSession, table: str, batch: str) -> int:
    """Data files of one batch; the batch filter prunes to that batch's directories."""
    files = spark.read.option("basePath", table).parquet(table) \
        .where(F.col(BATCH_COLUMN) == batch).select(F.col("_metadata.file_path"))
    return files.distinct().count()


def replace_days(df: DataFrame, table: str, days: list[str], batch: str,
                 num_files: int = DEFAULT_NUM_FILES) -> CommitInfo:
    """Replace the partitions of ``days`` in ``table`` with ``df`` in one commit.

    ``df`` must hold exactly the rows of these days. They are written as a new batch;
    the commit marks the days of every earlier visible batch as replaced, so
    other days are untouched and readers switch at once. Idempotent per ``batch``.
    """
    spark = df.sparkSession
    state = table_state(spark, table, batch)
    if state.done is not None:
        return state.done
    current = state.schema
    merged = merge_schema(current, df.schema)
    replaced: list[str] = []
    if current is not None:
        replaced = [f"{r['dt']}|{r[BATCH_COLUMN]}" for r in
                    _visible(spark, table, _raw(spark, table, current)).where(F.col("dt").isin(days))
                    .select("dt", BATCH_COLUMN).distinct().collect()]
    attempt, rows = _write_attempt(df.where(F.col("dt").isin(days)), table, batch, True, num_files)
    version = state.version + 1
    ts = _write_commit(spark, table, version, "WRITE",
                       {"mode": "Overwrite", "replaceWhere": "dt IN ({})".format(", ".join(f"'{d}'" for d in days)), "batch": batch},
                       {"numOutputRows": rows}, batch, attempt, replaced, merged)
    return CommitInfo(version, batch, rows, ts, data_batch=attempt)
