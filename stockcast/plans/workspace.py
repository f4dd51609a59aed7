"""Where jobs write their layers when the caller gives no folder.

Intermediate layers must live on storage every executor and a restarted
driver can reach, so they go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is set and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a new temporary folder is made and set
    as the checkpoint folder. On a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
        if not root and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="stockcast-"))
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for layers: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to storage every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/stockcast/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared root that is removed, with what was written to it, at the end."""
    folder = run_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
