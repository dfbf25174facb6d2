"""Session helpers: UTC time and a shared folder for job outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event texts without a zone are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as is. Only when the
    session has none (a local test session) is a fresh local folder made and
    registered, so ``DataFrame.checkpoint()`` works too; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share.")
    local = tempfile.mkdtemp(prefix="txnguard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
