"""Stored dimensions keep their keys, part files stream whole, and readers refuse values they would change."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.sources.raw import read_raw
from marketstar.sources.schemas import SCHEMAS


@pytest.fixture()
def parts(spark, sf001, tmp_path):
    """The raw tables as folders of several part files."""
    for table in SCHEMAS:
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_fact_keys_hold_when_files_are_split_anew(spark, parts):
    fact = jobs.fact_sales(spark, parts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        buyers = jobs.dim_customers(spark, parts).select("customer_key", F.col("customer_unique_id").alias("person"))
        joined = fact.join(buyers, "customer_key")
        assert joined.count() == fact.count() > 0
        assert joined.where(~F.col("person").eqNullSafe(F.col("customer_unique_id"))).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_streams_read_every_part_file(spark, parts):
    orders = spark.read.parquet(f"{parts}/purchases.parquet").select("order_id").distinct().count()
    assert jobs.streaming_order_dedup(spark, parts).count() == orders
    assert jobs.streaming_fact_append(spark, parts).count() > 0


@pytest.mark.parametrize("value, fits", [(12.34, True), (12.345, False)])
def test_prices_are_never_rounded(spark, tmp_path, value, fits):
    row = [("o1", 1, "p1", "s1", datetime(2018, 1, 1), value, Decimal("1.00"))]
    types = "order_id string, order_item_id int, product_id string, seller_id string, shipping_date timestamp_ntz, price double, freight_value decimal(10,2)"
    spark.createDataFrame(row, types).write.parquet(f"{tmp_path}/lines")
    if fits:
        assert read_raw(spark, f"{tmp_path}/lines", "purchase_lines").first().price == Decimal("12.34")
    else:
        with pytest.raises(ValueError, match="price"):
            read_raw(spark, f"{tmp_path}/lines", "purchase_lines")


def test_new_segment_reports_add_up(spark, sf001):
    by_state = jobs.rfm_segment_by_state(spark, sf001).groupBy("customer_segment").agg(F.sum("customer_count")).collect()
    assert dict(by_state) == {r.customer_segment: r.customer_count for r in jobs.rfm_distribution(spark, sf001).collect()}
    moved = jobs.rfm_segment_migration(spark, sf001)
    persons = jobs.fact_sales(spark, sf001).where("time_key <= 20180903").select("customer_unique_id").distinct().count()
    assert moved.agg(F.sum("customer_count")).first()[0] == persons
    share = jobs.monthly_category_share(spark, sf001)
    months = share.groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))
    running = jobs.running_revenue_by_month(spark, sf001).select("year", "month", F.col("revenue").alias("total"))
    assert months.join(running, ["year", "month"]).where("revenue != total").count() == 0
