"""Where jobs put the files they write.

On a cluster every executor must see the same folder, so the place is the
shared folder named by ``spark.checkpoint.dir`` (or by the ``catchlake.work.dir``
setting).  Only a local-mode session, whose executors share the driver's disk,
gets a scratch checkpoint folder when none is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "catchlake.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for lineage cuts and job output."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    checkpoint = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not checkpoint and sc.master.startswith("local"):
        checkpoint = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        sc.setCheckpointDir(checkpoint)
    if not checkpoint:
        raise ValueError(
            "No shared folder: set spark.checkpoint.dir (or catchlake.work.dir) "
            "to a location every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder for one run of a job (created by the first write)."""
    return f"{shared_dir(spark)}/catchlake-{label}-{uuid.uuid4().hex[:12]}"
