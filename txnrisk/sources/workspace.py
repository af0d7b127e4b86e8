"""Where jobs keep the tables they write.

Jobs write under the folder the session names in ``spark.checkpoint.dir``:
on a cluster that is shared storage every executor can reach, and it
survives the loss of any executor.  Only a local-mode session without that
setting gets a folder of its own.

Every run of a job gets a fresh folder, so a job only ever replaces files it
wrote itself during the same run (a replayed micro-batch or load replaces
its own earlier output inside that folder).
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


_LOCAL_ROOT: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is fixed when the session starts, so a
    local-mode session started without it gets one temporary folder per
    application instead; a cluster session without it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or ""
    if not root:
        sc = spark.sparkContext
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = _LOCAL_ROOT.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="txnrisk-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(shared_root(spark), "txnrisk", job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
