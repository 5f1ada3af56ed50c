"""Dashboard views that are kept up to date by the changes of each load, not computed anew from all sales.

``view_changes/`` beside the warehouse's tables holds, per load, what it added to or took from every combination of
year, buyer state and category: its own fact lines count forwards, the earlier lines that they replace count
backwards.  The views are sums over these few rows.  A load's changes follow from the stored tables alone, so a stopped
update is simply run again, and a load whose changes are stored is never read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.functions.measures import TOTAL, mean, pct
from marketstar.sinks import incremental
from marketstar.sinks.warehouse_store import table_path

CHANGES, LOG = "view_changes", "_view_log"
_SCHEMA = "year int, state string, category_english string, total_orders long, amounts long, revenue decimal(20,2)"


def _summed(lines: DataFrame, customers: DataFrame, products: DataFrame, sign: int) -> DataFrame:
    """Lines, non-NULL amounts and their sum per year, state and category, times ``sign``."""
    by_key = (lines.groupBy("sale_year", "customer_key", "product_key")
              .agg(F.count(F.lit(1)).alias("n"), F.count("total_amount").alias("amounts"), F.sum("total_amount").alias("amount")))
    return (by_key.join(customers.select("customer_key", "state"), "customer_key")
            .join(products.select("product_key", "category_english"), "product_key")
            .groupBy(F.col("sale_year").alias("year"), "state", "category_english")
            .agg((sign * F.sum("n")).alias("total_orders"), (sign * F.sum("amounts")).alias("amounts"),
                 (sign * F.coalesce(F.sum("amount"), F.lit(0))).cast(TOTAL).alias("revenue")))


def _done(spark: SparkSession, warehouse_dir: str) -> list[int]:
    """Numbers of the loads whose changes are stored."""
    try:
        return [r.seq for r in spark.read.schema("seq long").json(table_path(warehouse_dir, LOG)).distinct().collect()]
    except AnalysisException:
        return []


def update_views(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Add the changes of all loads committed since the last call; returns the views as ``read_views`` does."""
    batches = incremental.committed_batches(spark, warehouse_dir)
    done = _done(spark, warehouse_dir)
    customers, products = (incremental.read_dimension(spark, warehouse_dir, t, batches) for t in ("dim_customers", "dim_products"))
    for batch, seq in sorted(batches.items(), key=lambda b: b[1]):
        if seq not in done:
            added, replaced = incremental.changed_lines(spark, warehouse_dir, batch, batches)
            changes = _summed(added, customers, products, 1).unionByName(_summed(replaced, customers, products, -1))
            changes.write.mode("overwrite").parquet(f"{table_path(warehouse_dir, CHANGES)}/seq={seq}")
            # Changes count from here on.
            spark.createDataFrame([(seq,)], "seq long").coalesce(1).write.mode("append").json(table_path(warehouse_dir, LOG))
    return read_views(spark, warehouse_dir)


def read_views(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The stored views by name: v_gmv_by_year, v_revenue_by_state and v_category_performance."""
    done = _done(spark, warehouse_dir)
    if done:
        path = table_path(warehouse_dir, CHANGES)
        changes = spark.read.schema(f"{_SCHEMA}, seq long").parquet(path).where(F.col("seq").isin(done))
    else:
        changes = spark.createDataFrame([], _SCHEMA)

    def by(*keys: str) -> DataFrame:
        sums = changes.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("total_orders", "amounts", "revenue")))
        return sums.where("total_orders > 0").withColumn("revenue", F.when(F.col("amounts") > 0, F.col("revenue")).cast(TOTAL))

    return {
        "v_gmv_by_year": by("year").select("year", F.col("revenue").alias("gmv")),
        "v_revenue_by_state": by("state").select(
            "state", "total_orders", "revenue", pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("pct_share")),
        "v_category_performance": by("category_english", "year").select(
            "category_english", "year", "total_orders", "revenue", mean(F.col("revenue"), F.col("amounts")).alias("aov")),
    }


def all_view_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The rows of all stored views in one table, with NULL in the columns that a view lacks."""
    parts = [view.select(F.lit(name).alias("view_name"), "*") for name, view in read_views(spark, warehouse_dir).items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("view_name", "year", "state", "category_english", "total_orders", "gmv", "revenue", "pct_share", "aov")
