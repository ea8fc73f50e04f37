"""Where jobs keep the files they write.

Jobs that write (split files, quarantine tables, upserted tables, streaming
checkpoints) put their output under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. On a cluster that setting names shared storage that
every executor and a restarted driver can reach. Only a local-mode session
without the setting gets a private temporary folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder on "
            "shared storage that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tallyho-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_width(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or ``default`` when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    return int(value) if str(value).isdigit() else default
