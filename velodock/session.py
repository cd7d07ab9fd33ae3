"""Where jobs keep their working data.

On a cluster every job writes under the shared folder named by ``spark.checkpoint.dir``
(also used by ``DataFrame.checkpoint``).  Only a local session without that setting gets
a fresh private folder, created here and registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in local
    mode, a new folder is made and set as the checkpoint folder; a cluster session
    without the setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="velodock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Hold a setting of the session for a while; its own choice holds again afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that its size is known.

    The shuffle files behind it are of no more use and are dropped at once, where Spark can
    do so (4.1 and later).
    """
    spark = table.sparkSession
    path = new_work_dir(spark, label)
    with setting(spark, _DROP_SHUFFLES, "true"):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
