"""Session helpers: the reliable checkpoint folder."""

import tempfile

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `DataFrame.checkpoint()` writes to.

    Uses the session's `spark.checkpoint.dir` (a shared folder on a
    cluster).  Only a local-mode session without that setting gets a fresh
    folder of its own, since a machine-local folder is unusable when
    executors run elsewhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
