"""Reliable checkpoints for iterative and streaming jobs.

The checkpoint folder is the cluster's shared ``spark.checkpoint.dir``.  Only
a local-mode session without one gets a fresh temporary folder, so a run on
one machine works out of the box; on a cluster an unset folder is an error
rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (see the module notes)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="souq-checkpoints-")
        spark.conf.set(_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, name: str) -> str:
    """A folder for one job's state (streaming checkpoints, outputs) under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "jobs", name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
