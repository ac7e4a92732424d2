"""Reading the text tables, and the fold that a document falls in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``path``."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, ``0`` to ``folds - 1``, from a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds
