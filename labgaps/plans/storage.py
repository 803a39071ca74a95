"""Where a run keeps intermediate and saved tables, and how it writes them.

Intermediate tables go to the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for this purpose.  Only a local session without that
setting gets a fresh folder of its own, since local disk is then the only
disk there is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Also registers it as the checkpoint folder of the context.  A local
    session without the setting gets a new temporary folder; any other
    session without it is an error, since executors need a shared path.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="labgaps-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder, for one run's tables."""
    return f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for several consumers, surviving executor loss.

    It is written to the shared folder and read back, so a lost executor's
    part is not recomputed from the raw scans.  Consumers read only the
    columns they need, and Spark plans their joins from the true size.
    """
    path = fresh_dir(df.sparkSession, "reused")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cache(df: DataFrame) -> DataFrame:
    """Keep a small, often-read table in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
