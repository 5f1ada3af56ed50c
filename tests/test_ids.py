"""Short forms of ids: equal only for equal ids, whatever text an id is, and undone without loss."""

from pyspark.sql import functions as F

from marketstar.functions.ids import short_ids, whole_ids

HEX = "8cb6188806081261ae0652d7c776c6ec"
# Ids made up to look alike: other case, other length, a line end, blanks in front, and the bytes of a shortened id as text.
IDS = [HEX, HEX.upper(), HEX[:-1], HEX + "\n", HEX + "00", " " * 17 + HEX, " " * 16, "", "é" * 8, "a" * 16, "61" * 16, "o1", None]


def test_ids_come_back_unchanged_and_stay_different(spark):
    ids = spark.createDataFrame([(i, text) for i, text in enumerate(IDS)], "n int, order_id string")
    short = short_ids(ids).repartition(3, "order_id")
    assert [r.order_id for r in whole_ids(short).orderBy("n").collect()] == IDS
    assert short.select("order_id").distinct().count() == len(IDS)
    pairs = short.alias("a").join(short.alias("b"), "order_id").select("a.n", F.col("b.n").alias("m"))
    assert sorted(map(tuple, pairs.collect())) == [(i, i) for i in range(len(IDS) - 1)]


def test_hex_ids_take_half_the_bytes(spark):
    ids = spark.createDataFrame([(HEX,)], "order_id string")
    assert short_ids(ids).select(F.octet_length("order_id")).first()[0] == 16
