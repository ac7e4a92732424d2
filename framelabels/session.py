"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on: UTC day arithmetic, adaptive
# execution (runtime broadcast decisions from measured sizes, skew-join
# splitting, partition coalescing) and ANSI-safe parsing done explicitly.
# Filling tracks multiplies rows, so a task gets a small part of the input however
# large that is: files are read in small splits, and shuffles start with many
# partitions, which are merged up to the advisory size.  Partitioned writes keep a
# few files open instead of sorting all rows first.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


# Compressed input for each partition that a shuffle starts with, beyond the recommended number.
PARTITION_INPUT = 4 << 20


def configure(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session.

    With the size of a job's input, shuffles start with more partitions for a
    large one, so that a task's share doesn't grow with it.
    """
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = max(int(RECOMMENDED_CONF[start]), input_bytes // PARTITION_INPUT)
    for key, value in {**RECOMMENDED_CONF, start: str(partitions)}.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Used for checkpoints, streaming state and staged tables.  When the setting
    is absent and Spark runs in local mode, a fresh folder in the session's
    warehouse is created and registered as the checkpoint folder; on
    a cluster the setting is required, since a machine-local folder would not
    be visible to other executors.
    """
    value = None
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_framelabels-{uuid.uuid4().hex[:12]}"
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set("spark.checkpoint.dir", value)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Folders of the tables that this process staged, and the tables of the scope that is open.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet table in the shared folder and read it back.

    Cuts the lineage of results that feed several consumers, so each is
    computed once and a lost executor recomputes from the written table.  The
    table stays until :func:`discard` or the end of a :func:`staging` scope.
    """
    path = new_run_dir(df.sparkSession, purpose)
    if _scope.get() is not None:
        _scope.get().append(path)
    # Coordinates are digits, which this codec packs to half the size that the default does.
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _folders[table] = path
    return table


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`materialize` returned, once nothing reads it any more."""
    _remove(table.sparkSession, _folders.pop(table))


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside this scope when it ends.

    Results must be written or collected before then: what is read lazily from
    a staged table can't be read afterwards.
    """
    token = _scope.set([])
    try:
        yield
    finally:
        paths = _scope.get()
        _scope.reset(token)
        for path in paths:
            _remove(spark, path)
