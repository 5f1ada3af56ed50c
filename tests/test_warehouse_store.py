"""The warehouse is written only if its keys hold, and the audit counts what breaks each rule."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketstar.plans.warehouse import star_for
from marketstar.sinks.warehouse_store import WarehouseKeyError, audit_of, write_warehouse


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return star_for(spark, odd_dir)


def _violations(star):
    return {(r.table_name, r.rule): r.violations for r in audit_of(star).collect()}


def test_broken_keys_are_counted_and_nothing_is_written(star, tmp_path):
    used = star.lines.groupBy("product_key").count().orderBy(F.desc("count"), "product_key").first()
    repeated = star.dim_customers.limit(1)
    broken = replace(star, extras={}, dim_products=star.dim_products.where(F.col("product_key") != used.product_key),
                     dim_customers=star.dim_customers.union(repeated))
    good, bad = _violations(replace(star, extras={})), _violations(broken)
    assert not any(n for (_, rule), n in good.items() if rule.startswith(("pk:", "fk:")))
    assert bad["fact_sales", "fk:product_key"] == used["count"]
    assert bad["dim_customers", "pk:customer_key"] == 2
    with pytest.raises(WarehouseKeyError, match="fk:product_key"):
        write_warehouse(broken, str(tmp_path / "warehouse"))
    assert not os.path.exists(tmp_path / "warehouse")


def test_long_texts_are_counted(star):
    """The long city names are made up for the test."""
    before = _violations(replace(star, extras={}))
    longer = star.dim_geography.withColumn("city", F.lit("x" * 5000))
    after = _violations(replace(star, extras={}, dim_geography=longer))
    assert after["dim_geography", "len:city"] == star.dim_geography.count()
    assert {k: v for k, v in after.items() if k != ("dim_geography", "len:city")} == {
        k: v for k, v in before.items() if k != ("dim_geography", "len:city")}
