"""Session helpers: checkpoint folder lookup and partition sizing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs reliable storage for its state and none is set."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the session keeps checkpoints in.

    The folder comes from the running context, or from ``spark.checkpoint.dir``.
    Iterative jobs cut their lineage there, so on a cluster it must be storage
    that every executor can reach and that outlives a lost executor; a cluster
    session without one is an error. Only a local-mode session that has none
    gets a fresh temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # a single-machine session has no executors to lose: a fresh local
        # folder is as durable as the session itself
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running iterative or streaming jobs"
        )
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Inside this context joins and aggregations shuffle into ``partitions``,
    so that they meet data laid out in as many without moving it again. No side
    of a join is broadcast: in many steps that would send far more through the
    driver than one table."""
    inside = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in inside}
    for name, value in inside.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# List entries per partition of a persisted graph layout (about 100-200 MB).
ENTRIES_PER_PARTITION = 4_000_000


def layout_partitions(spark: SparkSession, entries: int) -> int:
    """Partitions for a graph layout of ``entries`` list entries: enough that
    none holds more than ``ENTRIES_PER_PARTITION`` entries, and at least one
    per core of the cluster. The layout is persisted and scanned in every
    iteration, so it is sized by the data, not by the session's shuffle
    setting (which adaptive execution would otherwise have to coalesce)."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, -(-int(entries) // ENTRIES_PER_PARTITION))


def spread(df):
    """Spread a frame that scans as fewer partitions than the cluster has
    cores (a small input in one split) round-robin over all cores, so that
    CPU-heavy per-row work such as XML parsing runs in parallel. A large
    input already has a split per core and is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
