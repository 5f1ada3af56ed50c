"""Shuffle sizing from input bytes, and tables stored on the way to a result."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from marketstar.operators.numbering import with_positions
from marketstar.session import SHUFFLE_PARTITION_BYTES, input_bytes, materialize, only_result, shared_dir, size_shuffles
from tests.conftest import DATA_DIR


def test_small_input_keeps_partition_count(spark):
    path = os.path.join(DATA_DIR, "sf0.01", "purchase_lines.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert input_bytes(spark, path) > 0
    assert size_shuffles(spark, [path]) == int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_large_input_raises_the_count_without_a_cap(spark):
    path = os.path.join(DATA_DIR, "sf0.01", "purchase_lines.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        wanted = int(input_bytes(spark, path) * 1e9 // SHUFFLE_PARTITION_BYTES) + 1
        assert wanted > 100_000 and size_shuffles(spark, [path], expansion=1e9) == wanted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_missing_path_counts_nothing(spark):
    assert input_bytes(spark, os.path.join(DATA_DIR, "no-such-folder")) == 0


def test_only_the_result_of_a_job_stays(spark):
    def tables():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/marketstar/*"))

    before = tables()

    def job():
        inner = only_result(spark, lambda: materialize(spark.range(5), "first"), "second")
        return with_positions(inner, [F.col("id").desc()])

    result = only_result(spark, job, "third")
    assert [path.rsplit("/", 1)[-1].split("-")[0] for path in tables() - before] == ["third"]
    assert sorted((r.id, r.position) for r in result.collect()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]

    def broken():
        materialize(spark.range(5), "first")
        raise ValueError("stopped halfway")

    after = tables()
    with pytest.raises(ValueError):
        only_result(spark, broken)
    assert tables() == after


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffled():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in manager.getAllFiles().mkString("|").split("|") if "shuffle_" in name}

    before = shuffled()
    rows = spark.range(1000).repartition(4, "id")
    stored = materialize(rows, "spread")
    assert shuffled() <= before
    assert stored.count() == 1000
