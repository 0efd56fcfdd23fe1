"""Where jobs keep the tables they write.

Jobs that save results (clean and quarantine tables, report snapshots,
merged order tables, streaming checkpoints) write under the cluster's shared
folder, the one Spark names in ``spark.checkpoint.dir``.  A caller may pass
explicit paths instead.  Only a local-mode session without that setting gets a
fresh folder of its own, because there every task runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises on a cluster where the setting is missing: a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lapsewatch-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/lapsewatch/{job}/{uuid.uuid4().hex}"
