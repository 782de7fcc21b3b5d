"""Where jobs keep the tables they write, and how they write and read them back.

Jobs that store a table (the curated trips, the risk table, the scorecard...)
write below a folder on the cluster's shared file system. By default that is
the session's ``spark.checkpoint.dir``, the folder every executor can reach;
a job never falls back to a machine-local temporary folder. Each run writes
into a fresh sub-folder, so reruns never overwrite or delete earlier output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``) for stored tables."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "railyard jobs store tables under spark.checkpoint.dir; set it to a folder on shared storage"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below ``base`` (default: ``shared_dir``)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/railyard/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` and return the stored table, read back with ``df``'s schema.

    Reading the stored copy cuts the lineage: later stages start from the
    written files, not from a recomputation of ``df``, and survive the loss of
    the executors that computed it.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))
