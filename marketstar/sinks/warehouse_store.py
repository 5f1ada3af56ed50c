"""Storing the warehouse.

Dimensions are written as Parquet tables and the fact partitioned by sale year, each write
replacing the previous version (a rerun never appends).  Before anything is written the
primary- and foreign-key rules of the constraint audit must hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.plans.quality import constraint_audit, key_violations
from marketstar.plans.warehouse import Star

TABLES = ("dim_customers", "dim_products", "dim_geography", "dim_time", "fact_sales")


class WarehouseKeyError(RuntimeError):
    """A primary- or foreign-key rule failed; nothing was written."""


def table_path(warehouse_dir: str, table: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{table}"


def audit_of(star: Star) -> DataFrame:
    """The constraint audit of ``star``, computed once and kept with it (about 25 rows)."""
    if "audit" not in star.extras:
        star.extras["audit"] = constraint_audit(star.tables()).cache()
    return star.extras["audit"]


def check_keys(star: Star) -> DataFrame:
    """Run the constraint audit; raise if a key rule fails.  Returns the audit."""
    audit = audit_of(star)
    bad = key_violations(audit).collect()  # at most nine rule rows
    if bad:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in bad)
        raise WarehouseKeyError(f"warehouse not written, key rules fail: {detail}")
    return audit


def write_warehouse(star: Star, warehouse_dir: str, audit: bool = True) -> DataFrame:
    """Audit keys, then overwrite the five tables; returns row counts read back."""
    if audit:
        check_keys(star)
    for name, df in star.tables().items():
        writer = df.write.mode("overwrite")
        if name == "fact_sales":
            df = df.withColumn("sale_year", F.floor(F.col("time_key") / 10000).cast("int"))
            writer = df.write.mode("overwrite").partitionBy("sale_year")
        writer.parquet(table_path(warehouse_dir, name))
    return stored_row_counts(star.lines.sparkSession, warehouse_dir)


def read_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    df = spark.read.parquet(table_path(warehouse_dir, table))
    return df.drop("sale_year") if table == "fact_sales" else df


def stored_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per stored table with the rows it holds."""
    parts = [read_table(spark, warehouse_dir, t).agg(F.lit(t).alias("table_name"),
                                                      F.count(F.lit(1)).alias("row_count"))
             for t in TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)
