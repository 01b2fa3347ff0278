"""Session helpers: checkpoint folder and per-run output folders.

Lineage is cut with DataFrame.checkpoint(), which writes to the folder named
by the session's `spark.checkpoint.dir` setting: a folder shared by the whole
cluster, so a lost executor never loses a checkpoint. Job outputs of the
bundled report runs go to fresh folders under the same shared location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from `spark.checkpoint.dir` (or a checkpoint folder already set on
    the context). Only a local-mode session without one gets a fresh private
    folder, since there the machine is the whole cluster; on a cluster an
    unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the session's shared checkpoint folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's outputs under the shared location."""
    return f"{checkpoint_root(spark)}/orderlens-runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write df to the shared checkpoint folder and continue from the stored copy.

    Used where a result feeds both a global statistic and the per-row output:
    the statistic and the output then read the stored rows instead of
    recomputing the plan twice, and a lost executor cannot lose them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
