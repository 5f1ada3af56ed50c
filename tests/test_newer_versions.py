"""Loads that replace known orders and lines, and dashboard views kept up by each load's changes, against full builds."""

from decimal import Decimal

import pytest

from marketstar.plans import views
from marketstar.plans.warehouse import build_star
from marketstar.sinks import incremental, saved_views
from marketstar.sources.schemas import SCHEMAS
from tests.compare import normalize_rows
from tests.test_incremental import LOAD_1, LOAD_2, _fact_rows, _raw, _ts

NOTHING = {t: [] for t in SCHEMAS}
# o1 changes its status, o2 its buyer, o3 is repeated twice, o6 is new and o9 has no lines.
NEWER_ORDERS = NOTHING | {"purchases": [
    ("o1", "c1", "returned", _ts(2017, 3, 1), None, None, None, None),
    ("o2", "c1", "shipped", _ts(2018, 5, 2), None, None, None, None),
    ("o3", "c3", "delivered", _ts(2017, 7, 9), None, None, None, None),
    ("o3", "c3", "delivered", _ts(2017, 7, 9), None, None, None, None),
    ("o4", "c2", "delivered", _ts(2018, 6, 1), None, None, None, None),
    ("o6", "c2", "created", _ts(2018, 8, 1), None, None, None, None),
    ("o9", "c2", "created", _ts(2018, 8, 1), None, None, None, None)]}
# A line changes its product, another its price; one is new and one as before.
NEWER_LINES = NOTHING | {"purchase_lines": [
    ("o1", 1, "p2", "s", None, Decimal("10.00"), Decimal("1.00")),
    ("o2", 1, "p1", "s", None, Decimal("31.00"), None),
    ("o6", 1, "p1", "s", None, Decimal("8.00"), Decimal("1.00")),
    ("o3", 1, "p1", "s", None, Decimal("40.00"), Decimal("4.00"))]}


def _newest(*loads):
    """All rows, those of replaced keys only from the last load that names them."""
    out = {t: [r for rows, _ in loads for r in rows[t]] for t in SCHEMAS}
    for table, width in (("purchases", 1), ("purchase_lines", 2)):
        out[table] = []
        for rows, newer in loads:
            if table in newer:
                keys = {r[:width] for r in rows[table]}
                out[table] = [r for r in out[table] if r[:width] not in keys]
            out[table] += rows[table]
    return out


LOADS = [(LOAD_1, ()), (NEWER_ORDERS, ("purchases",)), (LOAD_2, ()), (NEWER_LINES, ("purchase_lines",))]


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def _load(spark, warehouse, number):
    rows, newer = LOADS[number]
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, rows), f"load-{number}", newer)


def _stored(spark, warehouse):
    return _fact_rows(incremental.read_fact(spark, warehouse, incremental.committed_batches(spark, warehouse)))


def test_fact_and_views_equal_a_build_from_the_newest_rows(spark, warehouse):
    for number in range(len(LOADS)):
        _load(spark, warehouse, number)
        star = build_star(_raw(spark, _newest(*LOADS[:number + 1])))
        assert _stored(spark, warehouse) == _fact_rows(star.lines)
        # The views take in two loads at once, then one, then the last.
        if number:
            for name, view in saved_views.update_views(spark, warehouse).items():
                assert normalize_rows(view.collect()) == normalize_rows(views.BUILDERS[name](star.lines).collect()), name


def test_the_same_export_again_changes_nothing(spark, warehouse):
    for number in (0, 1):
        _load(spark, warehouse, number)
    saved_views.update_views(spark, warehouse)
    before, shown = _stored(spark, warehouse), normalize_rows(saved_views.all_view_rows(spark, warehouse).collect())
    incremental.refresh_warehouse(spark, warehouse, _raw(spark, NEWER_ORDERS), "again", ("purchases",))
    saved_views.update_views(spark, warehouse)
    assert _stored(spark, warehouse) == before
    assert normalize_rows(saved_views.all_view_rows(spark, warehouse).collect()) == shown
    # Nothing was even derived anew.
    added, replaced = incremental.changed_lines(spark, warehouse, "again", incremental.committed_batches(spark, warehouse))
    assert added.count() == replaced.count() == 0


def test_stop_halfway_keeps_the_old_state(spark, warehouse, monkeypatch):
    _load(spark, warehouse, 0)
    saved_views.update_views(spark, warehouse)
    before, shown = _stored(spark, warehouse), normalize_rows(saved_views.all_view_rows(spark, warehouse).collect())

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "_next_key", stop)
        with pytest.raises(RuntimeError):
            _load(spark, warehouse, 1)
    assert _stored(spark, warehouse) == before
    saved_views.update_views(spark, warehouse)
    assert normalize_rows(saved_views.all_view_rows(spark, warehouse).collect()) == shown

    _load(spark, warehouse, 1)
    star = build_star(_raw(spark, _newest(*LOADS[:2])))
    assert _stored(spark, warehouse) == _fact_rows(star.lines)
    changes = {(r.previous_status, r.order_status): r.line_count for r in incremental.status_changes(spark, warehouse, "load-0").collect()}
    assert changes == {("delivered", "returned"): 1, ("shipped", "shipped"): 1}


def test_newer_rows_are_found_with_one_shuffle(spark, capsys):
    columns = "order_id string, order_item_id int, price int"
    stored = spark.createDataFrame([("a", 1, 5), ("b", 1, 5), ("c", 1, 5), ("c", 1, 5), ("d", 1, 5)], columns)
    arrived = spark.createDataFrame([("a", 1, 5), ("b", 1, 6), ("c", 1, 5), ("e", 1, None), (None, 1, 5)], columns)
    changed = incremental._newer_versions(arrived, stored, ["order_id", "order_item_id"])
    changed.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, changed.collect())) == [("b", 1), ("c", 1), ("e", 1)]


def test_newer_rows_come_whole_from_the_same_shuffle(spark, capsys):
    columns = "order_id string, order_item_id int, price int"
    # One id is written as real ones are, so that both forms of an id are restored.
    real = "8cb6188806081261ae0652d7c776c6ec"
    stored = spark.createDataFrame([("a", 1, 5), (real, 1, 5), ("c", 1, 5), ("d", 1, 5), ("d", 1, 7), ("f", 1, 5)], columns)
    arrived = spark.createDataFrame([("a", 1, 5), (real, 1, 6), ("c", 1, 5), ("c", 1, 5), ("d", 1, 5), ("e", 1, None), (None, 1, 5)], columns)
    changed = incremental._newer_versions(arrived, stored, ["order_id", "order_item_id"], rows=True)
    changed.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, changed.collect()), key=str) == sorted(
        [(real, 1, 6), ("c", 1, 5), ("c", 1, 5), ("d", 1, 5), ("e", 1, None)], key=str)
