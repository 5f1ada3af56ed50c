"""Incremental refresh against a full build over all loads, on small hand-built inputs.

The second load is chosen so that every way a new row can change earlier results occurs:
a second row for an existing buyer, a translation for an earlier product, a lower-numbered
location row for a known zip, the buyer of an earlier order that had none, a product an
earlier line referenced, and an order outside the calendar.
"""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketstar.plans.warehouse import build_star
from marketstar.sinks import incremental
from marketstar.sources.raw import RawInputs
from marketstar.sources.schemas import SCHEMAS


def _ts(year, month, day):
    return datetime(year, month, day, 10, 0, 0)


LOAD_1 = {
    "buyer_rows": [("c1", "u1", "z1", "sp", "SP"), ("c2", "u2", "z2", "rio", "RJ")],
    "product_rows": [("p1", "cat_a", 1, 1, 1, 1, 1, 1, 1), ("p2", "cat_b", 1, 1, 1, 1, 1, 1, 1)],
    "category_names": [("cat_a", "A")],
    "geo_points": [(5, "z1", Decimal("1.0"), Decimal("1.0"), "sp", "SP"),
                   (7, "z2", Decimal("1.0"), Decimal("1.0"), "rio", "RJ")],
    "purchases": [("o1", "c1", "delivered", _ts(2017, 3, 1), None, None, None, None),
                  ("o2", "c2", "shipped", _ts(2018, 5, 2), None, None, None, None),
                  ("o3", "c3", "delivered", _ts(2017, 7, 9), None, None, None, None)],
    "purchase_lines": [("o1", 1, "p1", "s", None, Decimal("10.00"), Decimal("1.00")),
                       ("o1", 2, "p2", "s", None, Decimal("20.00"), None),
                       ("o2", 1, "p1", "s", None, Decimal("30.00"), Decimal("3.00")),
                       ("o3", 1, "p1", "s", None, Decimal("40.00"), Decimal("4.00"))],
}

LOAD_2 = {
    "buyer_rows": [("c3", "u3", "z1", "sp", "SP"), ("c1", "u1", "z1", "sp", "SP")],
    "product_rows": [("p3", "cat_a", 1, 1, 1, 1, 1, 1, 1)],
    "category_names": [("cat_b", "B")],
    "geo_points": [(2, "z2", Decimal("2.0"), Decimal("2.0"), "niteroi", "RJ")],
    "purchases": [("o4", "c2", "delivered", _ts(2018, 6, 1), None, None, None, None),
                  ("o5", "c1", "delivered", _ts(2019, 1, 2), None, None, None, None)],
    "purchase_lines": [("o4", 1, "p1", "s", None, Decimal("50.00"), Decimal("5.00")),
                       ("o5", 1, "p1", "s", None, Decimal("60.00"), Decimal("6.00")),
                       ("o2", 2, "p3", "s", None, Decimal("70.00"), Decimal("7.00"))],
}


def _raw(spark, rows):
    return RawInputs(**{t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in SCHEMAS})


def _union(spark, *loads):
    return RawInputs(**{t: spark.createDataFrame([r for load in loads for r in load[t]], SCHEMAS[t])
                        for t in SCHEMAS})


def _fact_rows(df):
    cols = ["order_id", "geography_key", "time_key", "total_amount", "order_status", "customer_unique_id"]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _full_build(spark, *loads):
    star = build_star(_union(spark, *loads))
    return star, {name: t.count() for name, t in star.tables().items()}


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def test_two_loads_equal_a_full_build(spark, warehouse):
    first = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "load-1"))
    _, want_1 = _full_build(spark, LOAD_1)
    assert first == want_1

    second = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2"))
    star, want_2 = _full_build(spark, LOAD_1, LOAD_2)
    assert second == want_2
    batches = incremental.committed_batches(spark, warehouse)
    assert _fact_rows(incremental.read_fact(spark, warehouse, batches)) == _fact_rows(star.lines)


def test_same_load_twice_changes_nothing(spark, warehouse):
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "load-1")
    once = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2"))
    again = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2"))
    assert once == again
    assert len(incremental.batch_log(spark, warehouse)) == 4


def test_stop_before_commit_then_restart(spark, warehouse, monkeypatch):
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "load-1")
    real_log = incremental._log

    def stop_at_commit(spark_, wh, batch_id, seq, state, next_keys=None):
        if state == "committed":
            raise RuntimeError("stopped")
        real_log(spark_, wh, batch_id, seq, state, next_keys)

    monkeypatch.setattr(incremental, "_log", stop_at_commit)
    with pytest.raises(RuntimeError):
        incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2")
    monkeypatch.setattr(incremental, "_log", real_log)

    # The interrupted load is invisible: the warehouse still equals the first load.
    _, want_1 = _full_build(spark, LOAD_1)
    assert _counts(incremental.stored_row_counts(spark, warehouse)) == want_1

    done = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2"))
    star, want_2 = _full_build(spark, LOAD_1, LOAD_2)
    assert done == want_2
    batches = incremental.committed_batches(spark, warehouse)
    assert _fact_rows(incremental.read_fact(spark, warehouse, batches)) == _fact_rows(star.lines)


def test_keys_are_unique_across_loads(spark, warehouse):
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "load-1")
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2")
    batches = incremental.committed_batches(spark, warehouse)
    for table, key in [("dim_customers", "customer_key"), ("dim_products", "product_key")]:
        df = incremental.read_dimension(spark, warehouse, table, batches)
        assert df.select(key).distinct().count() == df.count()
    fact = incremental.read_fact(spark, warehouse, batches)
    assert fact.select("sale_id").distinct().count() == fact.count()
    assert fact.where(F.col("customer_key").isNull() | F.col("product_key").isNull()).count() == 0


def test_stopped_load_retried_after_a_later_one(spark, warehouse, monkeypatch):
    later = {**{t: [] for t in SCHEMAS},
             "buyer_rows": [("c9", "u9", "z1", "sp", "SP")],
             "purchases": [("o9", "c9", "delivered", _ts(2018, 7, 1), None, None, None, None)],
             "purchase_lines": [("o9", 1, "p1", "s", None, Decimal("5.00"), Decimal("1.00")),
                                ("o1", 3, "p1", "s", None, Decimal("6.00"), Decimal("1.00"))]}
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "load-1")
    real_log = incremental._log

    def stop_at_commit(spark_, wh, batch_id, seq, state, next_keys=None):
        if state == "committed":
            raise RuntimeError("stopped")
        real_log(spark_, wh, batch_id, seq, state, next_keys)

    monkeypatch.setattr(incremental, "_log", stop_at_commit)
    with pytest.raises(RuntimeError):
        incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2")
    monkeypatch.setattr(incremental, "_log", real_log)
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, later), "load-3")
    done = _counts(incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_2), "load-2"))
    star, want = _full_build(spark, LOAD_1, LOAD_2, later)
    assert done == want
    fact = incremental.read_fact(spark, warehouse, incremental.committed_batches(spark, warehouse))
    assert _fact_rows(fact) == _fact_rows(star.lines)
    assert fact.select("sale_id").distinct().count() == fact.count()


def test_a_first_load_masks_nothing(spark, tmp_path):
    incremental.refresh_warehouse(spark, str(tmp_path), _raw(spark, LOAD_1), "first")
    masks = spark.read.schema("order_id string, seq long").option("recursiveFileLookup", True).parquet(f"{tmp_path}/superseded")
    assert masks.count() == 0
    incremental.refresh_warehouse(spark, str(tmp_path), _raw(spark, LOAD_2), "second")
    masks = spark.read.schema("order_id string, seq long").option("recursiveFileLookup", True).parquet(f"{tmp_path}/superseded")
    assert {r.order_id for r in masks.collect()} >= {"o1", "o2", "o3", "o4"}


def test_earlier_orders_are_searched_only_for_what_a_load_brings(spark, tmp_path, monkeypatch):
    warehouse, searched = str(tmp_path / "warehouse"), []
    semi = incremental._semi
    monkeypatch.setattr(incremental, "_semi", lambda df, keys, on: searched.append(on) or semi(df, keys, on))
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, LOAD_1), "first")
    nothing = {table: [] for table in LOAD_2}
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, nothing | {"purchases": LOAD_2["purchases"]}), "orders")
    assert searched == []
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, nothing | {"buyer_rows": LOAD_2["buyer_rows"]}), "buyers")
    assert searched == ["customer_id"]
