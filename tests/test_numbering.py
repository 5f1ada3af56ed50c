"""Positions and tiles must equal Spark's single-partition row_number and ntile."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstar.operators.numbering import with_positions, with_tiles


def _data(spark, n, seed):
    rnd = random.Random(seed)
    rows = [(f"id{i:04d}", rnd.choice([1, 1, 1, 1, 2, 3, None])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, v int")


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 13, 60])
@pytest.mark.parametrize("parts", [1, 3])
def test_tiles_equal_ntile(spark, n, parts):
    df = _data(spark, n, n * 7 + parts)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    ours = with_tiles(df.repartition(parts), order, 5, "t")
    expected = df.withColumn("t", F.ntile(5).over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(expected.collect())


def test_positions_are_one_to_n_in_order(spark):
    df = _data(spark, 200, 3)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last()]
    ours = with_positions(df, order, "p", partitions=4)
    expected = df.withColumn("p", F.row_number().over(Window.orderBy(*order)))
    got = {(r.id, r.p) for r in ours.collect()}
    assert got == {(r.id, r.p) for r in expected.collect()}
    assert {r.p_total for r in ours.collect()} == {200}


def test_hot_value_is_split_across_partitions(spark):
    # One value holds almost every row; ranging on the whole order still spreads it.
    rows = [(f"id{i:05d}", 1 if i % 50 else 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    ranged = df.repartitionByRange(4, *order)
    sizes = [r["count"] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1000
