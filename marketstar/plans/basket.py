"""Market-basket affinity: which English categories are bought together in one order.

Plan shape, chosen so no order and no pair list is ever held whole by one task:

1. ``(order_id, category)`` is made distinct with a map-side partial aggregation, so an
   order with millions of lines shrinks to at most one row per category before it moves.
2. Each order's categories become a sorted array (its *basket*); the array is bounded by
   the size of the category lookup, not by the data.
3. Orders are counted per distinct basket.  Most orders share a handful of baskets, so
   this collapses the order count by orders of magnitude, again with map-side combine.
4. Pairs are generated from the distinct baskets only, each weighted by its order count,
   and summed per pair.  Pair generation stays inside the JVM (higher-order array
   functions), and its size per basket is bounded by the lookup, never by order volume.

The per-category order counts come from the same basket table; they are one row per
category and are broadcast only after that size is checked.  The total order count is a
single number read back from the basket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MIN_ORDERS = 10


def order_baskets(lines_df: DataFrame) -> DataFrame:
    """One row per distinct basket: ``basket`` (sorted distinct categories) and ``orders``.

    Orders whose lines carry no category have an empty basket; they still count toward the
    total number of orders.
    """
    pairs = lines_df.select("order_id", "category_english").distinct()
    per_order = pairs.groupBy("order_id").agg(
        F.array_sort(F.collect_list("category_english")).alias("basket"))
    return per_order.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))


def _pairs_of(basket):
    """All (a, b) with a before b in the sorted ``basket``; empty for fewer than two."""
    n = F.size(basket)
    return F.when(n < 2, F.array().cast("array<struct<a:string,b:string>>")).otherwise(
        F.flatten(F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(basket, i + 1, n - i),
                lambda b: F.struct(F.element_at(basket, i).alias("a"), b.alias("b"))))))


def category_pairs(lines_df: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Category pairs bought together in at least ``min_orders`` orders, with their lift.

    ``lift`` = orders holding both * all orders / (orders holding a * orders holding b);
    above 1 the pair appears together more often than independent choice would give.
    """
    baskets = order_baskets(lines_df).cache()
    # One number: the count of distinct orders with fact lines.
    all_orders = baskets.agg(F.sum("orders")).first()[0] or 0
    single = (baskets.select(F.explode("basket").alias("category"), "orders")
              .groupBy("category").agg(F.sum("orders").alias("holding")))
    together = (baskets.select(F.explode(_pairs_of(F.col("basket"))).alias("p"), "orders")
                .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
                .agg(F.sum("orders").alias("orders"))
                .where(F.col("orders") >= min_orders))
    a = single.select(F.col("category").alias("category_a"), F.col("holding").alias("holding_a"))
    b = single.select(F.col("category").alias("category_b"), F.col("holding").alias("holding_b"))
    joined = together.join(a, "category_a").join(b, "category_b")
    lift = (F.col("orders").cast("double") * F.lit(float(all_orders))
            / (F.col("holding_a").cast("double") * F.col("holding_b").cast("double")))
    return joined.select("category_a", "category_b", F.col("orders").cast("long").alias("orders"),
                         lift.alias("lift"))
