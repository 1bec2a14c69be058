"""Reading the raw input tables and locating the job's shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and the tables the jobs publish.

    Uses the checkpoint directory the cluster names (``spark.checkpoint.dir``
    or the context's checkpoint directory). When neither is set, a local session
    gets a folder under the SQL warehouse; on a cluster that could be a disk of
    one machine, so it is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_fintally_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """Stable per-job folder under the shared work root (tables replaced in place)."""
    return f"{work_root(spark)}/fintally/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, for outputs that must not exist yet."""
    return f"{work_root(spark)}/fintally/{name}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work root and read it back.

    This cuts the lineage (a lost executor replays from the stored files, not
    from the start of the job) and fixes values that must not be computed
    twice, such as slice numbers taken after a sampled range partitioning.
    Unlike an eager ``checkpoint()``, the data is computed in a single pass.
    """
    path = run_folder(df.sparkSession, f"_stages/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
