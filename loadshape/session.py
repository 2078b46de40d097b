"""Where jobs put the tables they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` so that
the files survive the loss of an executor and are visible to every node.
On a local master with no such setting, a fresh folder under the system
temporary directory is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one locally if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; it is unset"
        )
    root = tempfile.mkdtemp(prefix="loadshape-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root for one output table."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
