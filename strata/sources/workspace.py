"""Where jobs keep their tables, checkpoints and landing folders.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (every executor
can reach it, so lost executors do not lose state). Only a local-mode session without that
setting gets a fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<shared root>/strata/<name>-<unique id>``."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
