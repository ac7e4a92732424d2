"""Typed readers for the ten source tables.

Two sources are supported:

* Parquet snapshots, one ``<name>.parquet`` file or folder per table under a
  root path (what :func:`snapshot_tables` writes).
* A relational database over JDBC, read in parallel by integer key ranges.

Both return a :class:`Tables` bundle of lazy DataFrames with the declared
schemas of :mod:`framelabels.schema`.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.schema import CHANGE_SCHEMA, SPLIT_COLUMNS, TABLE_NAMES, TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The ten source tables as DataFrames."""

    project: DataFrame
    label: DataFrame
    task: DataFrame
    data: DataFrame
    image: DataFrame
    segment: DataFrame
    job: DataFrame
    shape: DataFrame
    track: DataFrame
    keyframe: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, f.name) for name, f in zip(TABLE_NAMES, fields(self))}

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)


def _bundle(frames: dict[str, DataFrame]) -> Tables:
    return Tables(*(frames[name] for name in TABLE_NAMES))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (columns in declared order)."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(c).cast(schema[c].dataType) for c in schema.names])


def read_tables(spark: SparkSession, root: str) -> Tables:
    """Read the ten tables stored as Parquet under ``root``."""
    return _bundle({name: read_table(spark, root, name) for name in TABLE_NAMES})


def tables_size(spark: SparkSession, root: str) -> int:
    """Bytes of the ten Parquet tables under ``root``."""
    total = 0
    for name in TABLE_NAMES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        total += path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return total


def read_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Read the log of job changes stored as Parquet under ``root``."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{root.rstrip('/')}/engine_jobchange.parquet")


# Rows a database hands over at a time; without it some drivers hold a whole partition in memory.
FETCH_ROWS = "10000"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    schema: str = "public",
    num_partitions: int = 64,
) -> DataFrame:
    """Read one table over JDBC, split into ``num_partitions`` key ranges.

    The bounds come from one ``min/max`` query on the split column, so each
    executor reads a contiguous id range and no single connection carries the
    whole table.  Columns are cast to the declared types.
    """
    props = {"fetchsize": FETCH_ROWS, **(properties or {})}
    table = f"{schema}.{name}" if schema else name
    column = SPLIT_COLUMNS[name]
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) AS b",
        properties=props,
    ).first()
    declared = TABLE_SCHEMAS[name]
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    return df.select(*[F.col(c).cast(declared[c].dataType).alias(c) for c in declared.names])


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    schema: str = "public",
    num_partitions: int = 64,
) -> Tables:
    """Read the ten tables from a database over JDBC with declared types."""
    return _bundle(
        {
            name: read_jdbc_table(spark, url, name, properties, schema, num_partitions)
            for name in TABLE_NAMES
        }
    )


def snapshot_tables(tables: Tables, root: str) -> DataFrame:
    """Write each table as its own Parquet snapshot folder under ``root``.

    Each snapshot is range-partitioned and sorted by its split column (job,
    track or media item ids) and frame, so the row-group statistics of its
    files let later reads of a few jobs skip the rest, and a busy job or long
    video spreads over several files.  A rerun replaces a table's
    snapshot whole (``overwrite``); Spark's commit protocol only publishes a
    folder's files once every task has finished.  Returns one row per table
    with the number of rows written, counted from the snapshot itself.
    """
    spark = tables.job.sparkSession
    counts = []
    for name, df in tables.by_name().items():
        target = f"{root.rstrip('/')}/{name}.parquet"
        keys = [SPLIT_COLUMNS[name], *(["frame"] if "frame" in df.columns else [])]
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
