"""Session settings, the shared working folder and lineage cuts.

Every job here writes tables and checkpoints under one shared folder: the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must be present, because executors on different machines need to see
the same files.  Only a ``local[...]`` session without the setting (a laptop or
a test run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library expects; tests and the timing script use them,
# clusters set their own shuffle partition count.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
ROWS_PER_PARTITION = 1_000_000


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (for tests and demos)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("serialstore")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        return False
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  Only a local session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder that every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="serialstore-")
    sc.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/serialstore-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def enough_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Shuffles planned inside have a partition for each ROWS_PER_PARTITION rows of ``df``, or more.

    Spark merges small partitions again, but with a fixed number of them a task's memory
    would grow with the table.
    """
    spark = df.sparkSession
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    usual = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    return _setting(spark, name, str(max(usual, -(-df.count() // ROWS_PER_PARTITION))))


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside delete their shuffle files when they end.

    Otherwise the files stay until the driver collects its garbage, and a job of many steps
    fills the disks with what it has long written to tables.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Used where a plan must not be recomputed: sampled range bounds and row
    positions must stay fixed, and rows must not change after they are written.
    The table survives the loss of the executors that made it, costs one pass
    (an eager reliable checkpoint computes its plan twice), and later reads of
    it get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/serialstore-lineage/{uuid.uuid4().hex}"
    with brief_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that holds it; a missing one is left alone."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.delete(folder, True)


class WorkTables:
    """Tables that one job writes under the shared folder and deletes when nothing reads them.

    ``save`` cuts lineage like :func:`cut_lineage`; ``drop`` deletes exactly the
    tables this object wrote, except those named in ``keep``.
    """

    def __init__(self, spark: SparkSession, name: str = "work") -> None:
        self.spark = spark
        self._base = workspace(spark, name)
        self._paths: list[str] = []

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` once, with the writer's ``options``, and return it read back from the written table."""
        path = f"{self._base}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        with brief_shuffles(self.spark):
            df.write.options(**options).parquet(path)
        self._paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep: int = 0) -> None:
        """Delete the tables written so far, but for the last ``keep``."""
        gone = self._paths[: len(self._paths) - keep]
        self._paths = self._paths[len(gone):]
        for path in gone:
            delete_folder(self.spark, path)
