"""Shared working folders for intermediate and scratch output.

Intermediate tables and streaming checkpoints must live on storage every executor can
reach, so the root is the cluster's ``spark.checkpoint.dir`` or the checkpoint folder set on
the context. Only a session on one machine that has neither gets a private folder; on a
cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a private one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="featureline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/featureline-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared root and return it read back.

    Cuts the lineage in one pass (a reliable ``checkpoint()`` computes its input twice
    unless cached), and the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """A private folder for one job's intermediate tables, removed when the job ends.

    Use as a context manager around work whose results no longer need the intermediates
    (for example once the final output is written). Only the folder this object created
    in this run is ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, f"scratch-{name}")
        self._count = 0

    def materialize(self, df, name: str):
        """Like ``materialize``, inside this scratch folder."""
        self._count += 1
        path = f"{self.root}/{self._count:04d}-{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)
