"""Session helpers: a local session for tests and a per-run work folder.

On a cluster, every intermediate a job writes (checkpoints, reports, CSV
extracts) goes below ``spark.checkpoint.dir``, which must name a folder that
all executors share.  Only a local session may fall back to a fresh folder in
``/tmp``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# The folder behind each table that ``stored`` has written.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "basketry", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """SQL settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    Scans split files into pieces of ``target_partition_bytes``; the first
    shuffle of every job gets about one partition per such piece (at least two
    waves of tasks), and adaptive execution then merges small partitions to
    the same size and splits skewed ones, so a key holding a large share of
    the rows is spread over several tasks instead of spilling one.
    """
    pieces = max(1, input_bytes // target_partition_bytes)
    shuffle_partitions = max(2 * total_cores, int(pieces))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session, a fresh folder under
    ``/tmp`` is created and recorded in the session; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="basketry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint root for one job run; the first write creates it."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, the path as its object, and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but in compressed columns, so later
    steps read only the columns they use and survive the loss of an executor.
    The files go when the application ends, or with :func:`discard`; write a
    result elsewhere to keep it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    fs, folder, _ = hadoop_fs(spark, path)
    fs.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned, when nothing will read them any more."""
    fs, folder, _ = hadoop_fs(table.sparkSession, _FOLDERS.pop(table))
    fs.delete(folder, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the checkpointed frame.

    An eager checkpoint computes the plan once while writing the files.  The
    result keeps its partitioning and no longer depends on the plan's inputs,
    so a lost executor recomputes nothing upstream of it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
