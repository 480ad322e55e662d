"""Where jobs keep the files they write.

Jobs that land tables, cut lineage or keep stream checkpoints need a folder all
executors share. It is read from the session: ``spark.landfall.lake`` when set,
else a ``landfall`` folder under ``spark.checkpoint.dir``, or, where that is not
set, under the warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.landfall.lake"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, see the module's description."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jsc_dir.get() if jsc_dir.isDefined() else None
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return path.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder under which a job run keeps its lake, checkpoints and staging."""
    path = spark.conf.get(LAKE_CONF, None)
    return path.rstrip("/") if path else f"{checkpoint_dir(spark)}/landfall"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``; never reused."""
    return f"{lake_root(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
