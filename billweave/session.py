"""Session-level settings the jobs rely on: where checkpoints and job output live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.billweave.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, activated for ``DataFrame.checkpoint``.

    It is taken from the context or from ``spark.checkpoint.dir``. On a cluster
    an unset folder is an error: a machine-local folder would not survive the
    loss of an executor. Only a local-mode session, where driver and
    executors share one machine, gets a fresh temporary folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="billweave-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``spark.billweave.warehouse`` when set, otherwise a ``billweave`` folder
    under the checkpoint directory.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/billweave"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of job ``name``."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
