"""Reading the flat tables and choosing a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables a query folder holds, each as ``<folder>/<name>.parquet``.
TABLE_NAMES = ("cricket_matches", "deliveries", "raw_docs", "match_files", "match_deletions")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(folder, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables of this session.

    Uses the cluster's ``spark.checkpoint.dir`` (a shared file system path on
    a cluster), or the checkpoint folder already set on the SparkContext.
    Only a local-mode session with neither gets a fresh private temporary
    folder, which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="wicketlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under :func:`work_root`."""
    return os.path.join(work_root(spark), "wicketlake", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh run folder and read it back, which cuts its lineage."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
