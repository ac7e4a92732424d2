import os

import pytest
from pyspark.sql import functions as F

from framelabels.session import configure, discard, materialize, shared_dir, staging


def staged(spark, purpose):
    folder = shared_dir(spark).removeprefix("file:")
    return [name for name in os.listdir(folder) if name.startswith(purpose)]


def test_staged_tables_last_as_long_as_their_scope(spark):
    kept = materialize(spark.range(3), "outside-scope")
    with staging(spark):
        assert materialize(kept, "inside-scope").count() == 3
        assert staged(spark, "inside-scope")
    assert not staged(spark, "inside-scope")
    assert kept.count() == 3
    discard(kept)
    assert not staged(spark, "outside-scope")


def test_tables_of_a_failed_job_are_removed(spark):
    with pytest.raises(ZeroDivisionError), staging(spark):
        materialize(spark.range(3), "failed-scope")
        1 / 0
    assert not staged(spark, "failed-scope")


def test_only_staged_tables_can_be_discarded(spark):
    with pytest.raises(KeyError):
        discard(spark.range(3))


def test_tasks_stay_small_whatever_the_number_of_shuffle_partitions(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "1")
    spread = session.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text")).repartition("id")
    sizes = spread.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")).alias("size")).collect()
    assert max(r["size"] for r in sizes) < 20_000_000


def test_shuffles_of_a_large_input_start_with_more_partitions(spark):
    def start(size):
        session = configure(spark.newSession(), size)
        return int(session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))

    assert start(0) == start(100 << 20) == 400
    assert start(20 << 30) == 2 * start(10 << 30) > 400


def test_partitioned_writes_do_not_sort_all_rows(spark, tmp_path):
    session = configure(spark.newSession())
    session.sql(f"CREATE TABLE halves (id BIGINT, half BIGINT) USING parquet PARTITIONED BY (half) LOCATION '{tmp_path}/halves'")
    try:
        plan = session.sql("EXPLAIN INSERT INTO halves SELECT id, id % 2 FROM range(1000)").first()[0]
    finally:
        session.sql("DROP TABLE halves")
    assert "InsertInto" in plan and "Sort" not in plan
