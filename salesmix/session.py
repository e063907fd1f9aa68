"""Session helpers: the shared work folder and the checkpoint folder.

Jobs that store tables or files (the warehouse layers, exports, streaming state)
write under the folder the cluster names in ``spark.checkpoint.dir``, which on
a cluster is a shared, fault-tolerant file system visible to every executor.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context names a unique sub-folder of the configured one; use its parent.
        return root.rsplit("/", 1)[0]
    configured = sc.getConf().get(CHECKPOINT_CONF)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: a cluster job needs a shared folder for checkpoints and stored tables"
        )
    local = tempfile.mkdtemp(prefix="salesmix-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    checkpoint_root(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run's stored output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/salesmix-{purpose}-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder that holds what a job last stored for the tables of the folder ``source``."""
    name = re.sub(r"\W+", "-", source.rstrip("/").rsplit("/", 1)[-1])
    return f"{checkpoint_root(spark).rstrip('/')}/salesmix-{purpose}-{name}-{zlib.crc32(source.encode()):08x}"
