"""Session helpers: the UTC clock and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Table states take about this many times as much memory as space in Parquet files.
UNPACKED_SIZE = 8
SIZE_FACTOR = "spark.sql.sources.fileCompressionFactor"


def size_tables_unpacked(spark: SparkSession) -> None:
    """Let Spark judge tables by their size in memory, unless a factor is set already.

    By their files it takes large states for small and sends them whole through the driver to join them.
    """
    if float(spark.conf.get(SIZE_FACTOR)) == 1:
        spark.conf.set(SIZE_FACTOR, str(UNPACKED_SIZE))


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; delivered timestamps are UTC wall times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no setting, a fresh folder under the system temp directory is
    created and registered, which is what tests need. On a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def lasting_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """A folder under the shared checkpoint folder that every later run over the same source finds again."""
    return f"{checkpoint_root(spark)}/{name}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"
