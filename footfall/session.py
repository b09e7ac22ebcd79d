"""Where jobs keep stream checkpoints, stored tables and lineage cuts.

Everything durable goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor.  Only a
local session with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local session without one gets a new temporary folder; a cluster
    session without one is an error, since machine-local folders do not
    survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for stream state")
    root = tempfile.mkdtemp(prefix="footfall-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/footfall/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its tables and progress for one input, the same in every run."""
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/footfall/{job}/{name}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder so that they are not computed again."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written to a table of their own in the shared checkpoint folder: compressed, read by column."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
