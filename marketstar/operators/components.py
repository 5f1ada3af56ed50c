"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach.

    ``links`` has two columns of ids of one type; rows with a null are ignored.  Returns ``id`` and
    ``component``.  In each round every id moves to its smallest neighbour, and to that one's
    neighbour in turn; links within one place disappear.  Ids are ordered by a hash, so long chains
    shrink by a constant factor a round instead of one link at a time.
    """
    left, right = links.columns
    node = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    edges = materialize(links.dropna().filter(F.col(left) != F.col(right))
                        .select(node(left).alias("a"), node(right).alias("b")).distinct(), "links")
    places = None
    while edges.head(1):
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("to"))
        far = near.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moves = materialize(near.join(far, "to").select(F.col("a").alias("from"), F.col("next").alias("to")), "moves")
        a, b = (moves.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        edges = materialize(edges.join(a, "a").join(b, "b").filter("a_to != b_to")
                            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
        if places is None:
            places = moves.select(F.col("from").alias("node"), "to")
        else:
            on = moves.select(F.col("from").alias("to"), F.col("to").alias("next"))
            places = materialize(places.join(on, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "places")
    if places is None:
        return links.select(F.col(left).alias("id"), F.col(right).alias("component")).limit(0)
    least = places.groupBy("to").agg(F.min("node.id").alias("component"))
    return places.join(least, "to").select(F.col("node.id").alias("id"), "component")
