"""Category pairs against a brute-force count over small hand-built lines."""

from collections import Counter
from itertools import combinations

from marketstar.plans.basket import category_pairs


def _brute(rows, min_orders):
    baskets = {}
    for order_id, category in rows:
        baskets.setdefault(order_id, set())
        if category is not None:
            baskets[order_id].add(category)
    holding = Counter(c for b in baskets.values() for c in b)
    together = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    n = len(baskets)
    return {(a, b): (k, k * n / (holding[a] * holding[b]))
            for (a, b), k in together.items() if k >= min_orders}


def test_pairs_match_brute_force(spark):
    rows = [
        ("o1", "toys"), ("o1", "toys"), ("o1", "garden"), ("o1", "books"),
        ("o2", "toys"), ("o2", "garden"),
        ("o3", "garden"), ("o3", "books"), ("o3", None),
        ("o4", "toys"),
        ("o5", None),
        ("o6", "books"), ("o6", "toys"), ("o6", "garden"), ("o6", "garden"),
        ("o7", "Toys"), ("o7", "toys"),
    ]
    df = spark.createDataFrame(rows, "order_id string, category_english string")
    got = {(r.category_a, r.category_b): (r.orders, r.lift)
           for r in category_pairs(df, min_orders=1).collect()}
    want = _brute(rows, 1)
    assert got.keys() == want.keys()
    for key, (orders, lift) in want.items():
        assert got[key][0] == orders
        assert abs(got[key][1] - lift) < 1e-12


def test_pairs_below_support_are_dropped(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "x"), ("c", "z")]
    df = spark.createDataFrame(rows, "order_id string, category_english string")
    got = {(r.category_a, r.category_b): r.orders for r in category_pairs(df, min_orders=2).collect()}
    assert got == {("x", "y"): 2}
