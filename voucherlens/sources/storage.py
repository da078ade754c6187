"""Where jobs keep the files they write.

Jobs that write (hand-off folders, warehouse versions, merged histories,
streaming checkpoints) take their base folder as an argument.  When a caller
has none, :func:`work_root` uses the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, which is then also registered as its checkpoint
directory; on a cluster a missing setting is an error, because a machine-local
folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared base folder for files written by jobs of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="voucherlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path ``<base>/<name>-<random>`` (not created)."""
    return f"{(base or work_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
