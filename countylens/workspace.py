"""Where jobs put the tables they write when the caller names no folder.

Jobs that materialize output (profile tables, CSV copies, streaming
checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or, when that is unset, under the session's
warehouse folder), never under a machine-local temporary folder, so the
output survives the loss of any executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    ``spark.checkpoint.dir`` when the session names one, else the context's
    checkpoint folder, else ``countylens-checkpoints`` under the session's
    warehouse folder (``spark.sql.warehouse.dir``), which the cluster also
    names as shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse, "countylens-checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder ``<checkpoint root>/countylens/<name>-<unique>``."""
    return os.path.join(checkpoint_root(spark), "countylens", f"{name}-{uuid.uuid4().hex}")


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder of a table that each run of a job replaces."""
    return os.path.join(checkpoint_root(spark), "countylens", "tables", name)


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder.

    Keeps a folder the context already has; otherwise uses
    ``<checkpoint root>/rdd``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(checkpoint_root(spark), "rdd")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For small intermediates that several branches of a plan consume: the
    input behind them is then read once, and the lineage is cut so a lost
    executor does not trigger recomputation from the source.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Versions of a table by number, and whether each was written completely."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = [status.getPath() for status in fs.listStatus(path) if status.getPath().getName().startswith("v=")]
    return {int(v.getName()[2:]): fs.exists(jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")) for v in found}


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of a versioned table's newest complete version, or None."""
    done = [number for number, complete in _versions(spark, folder).items() if complete]
    return os.path.join(folder, f"v={max(done)}") if done else None


def next_version(spark: SparkSession, folder: str) -> str:
    """Unused path for a versioned table's next version."""
    return os.path.join(folder, f"v={max(_versions(spark, folder), default=-1) + 1}")


def read_versioned(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    path = newest_version(spark, folder)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version of a versioned table and return it.

    Readers take the newest complete version, so they see the old table until
    the new one is written, and ``df`` may read the old one.
    """
    path = next_version(df.sparkSession, folder)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
