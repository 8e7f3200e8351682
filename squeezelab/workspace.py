"""Where jobs keep the tables and stream checkpoints they write.

Jobs never pick a machine-local folder. They use the shared folder the cluster names in
`spark.checkpoint.dir`, read from the session, and give every run its own sub-folder so that a
leftover of an earlier run can never leak into a new one. Library functions that must resume after
a stop (the upserts and the stream) take their folders as arguments instead, so a restart passes
the same folders again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; also makes it the RDD checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        current = sc.getCheckpointDir()
        if not current:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store or a "
                "cluster-wide mount) that the jobs may write their tables and checkpoints to"
            )
        return current.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared work folder."""
    return f"{work_dir(spark)}/squeezelab/{job}/run-{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of tables (`<root>/<name>.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"
