"""Session helpers: sensible defaults for the jobs and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (one customer may hold a large share of
# all rows) and turns sort-merge joins into broadcast joins once a side is known small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams keep the ids they have seen; these outgrow an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the defaults above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system. It is read from the session; when
    nothing is configured, a new folder below the session's warehouse serves, which all
    executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/checkpoints-{uuid.uuid4().hex[:8]}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop path object and the file system that holds it."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(sc._jsc.hadoopConfiguration())


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Has a folder that this run has written removed when the application ends."""
    location, files = _filesystem(spark, path)
    files.deleteOnExit(location)


class Stages:
    """Tracks the stage folders one job run writes, so the run can remove them (and
    only them) once its output is written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def cleanup(self) -> None:
        for path in self.paths:
            location, files = _filesystem(self.spark, path)
            files.delete(location, True)
        self.paths.clear()


def materialize(df, stages: Stages | None = None):
    """Computes ``df`` once and writes it as Parquet below the checkpoint folder, cutting
    its lineage (one job, no recomputation; later reads are pruned column scans).
    With ``stages`` the folder is removed when these are cleaned up, and otherwise when the
    application ends.

    Used for stages that a job reads many times: later stages read the stored rows
    instead of recomputing the joins behind them, plans stay small, and a lost executor
    costs only the stage it was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stages")
    df.write.parquet(path)
    remove_at_exit(spark, path)
    if stages is not None:
        stages.paths.append(path)
    return spark.read.parquet(path)


# Rows of the largest table that one task takes in where it joins, groups and sorts by one key.
ROWS_PER_TASK = 100_000


def spread(df, rows: int, *keys: str):
    """Deals ``df`` out by ``keys`` to as many tasks as ``rows`` rows need.

    Adaptive execution sizes tasks by the compressed bytes that they read, so a task that holds
    its rows in several joins and sorts takes more memory the more data there is. With a number
    of partitions that follows the rows, each task keeps its size. Tables to be joined by these
    keys take the same ``rows``, and are then not shuffled again."""
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location below the checkpoint folder for a job's intermediate tables."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex[:12]])
