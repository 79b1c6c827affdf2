"""Where jobs keep their tables and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
read from the session. Only a local-mode session without that setting gets a fresh
temporary folder of its own, as tests do; a cluster session without it is refused,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (a temporary one for unset local sessions)."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="salesyard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_location(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (database name, folder) pair for one run of a job."""
    tag = uuid.uuid4().hex[:12]
    safe = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return f"{safe}_{tag}", f"{work_root(spark)}/{safe}-{tag}"
