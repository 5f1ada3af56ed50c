"""Mix sources to target weights, repeating documents only where a source is too small.

Documents are grouped by the set of sources they belong to.  Words flow from these groups to the
sources' quotas at least cost; a document's second use costs more than its first, so repetition
starts only once fresh words run out.  The flow is solved on one row per group; choosing the
documents that a group gives is a Spark job: whole passes take every document, and the rest takes
documents in a seeded random order up to the exact number of words.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.quality_rules import words
from marketstar.llm.rows import content_key, keyed
from marketstar.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_PASSES = 2
PASS_COSTS = (1, 4)
SEED = 17
#: A group's documents are summed in so many slices to find where the partial pass ends.
SLICES = 4096


def source_order(sources) -> list:
    """Source names by code point, the missing one last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def targets(sizes: dict, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MAX_PASSES) -> dict:
    """Words wanted of each source.

    ``weights`` repeat over the sources in order.  The budget is a share of all words; what a source would
    get beyond ``most`` times its size goes to the others by weight.
    """
    order = source_order(sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, open_ = budget * sum(sizes.values()), {}, list(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: share * weight[s] for s in open_}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
        open_ = [s for s in open_ if s not in out]
    return out


def cheapest_flow(groups: dict[tuple, int], quotas: dict, costs: Sequence[int] = PASS_COSTS) -> dict[tuple, int]:
    """Words that each group of documents gives, over all its sources, filling the quotas at least cost.

    Successive shortest paths with potentials: every step sends as much as fits along the cheapest way
    from a group's words to an unfilled quota, moving earlier choices where that helps.
    """
    arcs: list[list] = []
    near = defaultdict(list)

    def arc(a, b, room, cost):
        near[a].append(len(arcs))
        arcs.append([b, room, cost])
        near[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for g, size in groups.items():
        for cost in costs:
            arc("start", ("group", g), size, cost)
        for s in g:
            arc(("group", g), ("source", s), size * len(costs), 0)
    for s, quota in quotas.items():
        arc(("source", s), "end", round(quota), 0)
    height = defaultdict(int)
    while True:
        far, came, heap, n = {"start": 0}, {}, [(0, 0, "start")], 0
        while heap:
            d, _, node = heapq.heappop(heap)
            if d > far[node]:
                continue
            for k in near[node]:
                to, room, cost = arcs[k]
                if room > 0 and (e := d + cost + height[node] - height[to]) < far.get(to, float("inf")):
                    far[to], came[to], n = e, k, n + 1
                    heapq.heappush(heap, (e, n, to))
        if "end" not in far:
            break
        longest = max(far.values())
        for node in list(near):
            height[node] += far.get(node, longest)
        way, node = [], "end"
        while node != "start":
            way.append(came[node])
            node = arcs[came[node] ^ 1][0]
        sent = min(arcs[k][1] for k in way)
        for k in way:
            arcs[k][1] -= sent
            arcs[k ^ 1][1] += sent
    given = dict.fromkeys(groups, 0)
    for k in near["start"]:
        given[arcs[k][0][1]] += arcs[k ^ 1][1]
    return given


def mix(docs: DataFrame, sources: str = "source", weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        seed: int = SEED) -> DataFrame:
    """Choose how many words the mix takes of every document.

    ``sources`` is a column with a source name, or with an array of them where sources overlap.  Returns
    doc_id, sources (array), size (words), source_size and target (of the document's first source) and taken,
    one row per input row.  ``taken`` beyond ``size`` means repetition, never more than twice; the document at the
    edge of a partial pass gives some of its words.  Null texts have size 0; a null source is a source of its
    own, last in order.  Equal inputs and seeds give equal mixes, also where rows share a doc_id or have none: they are drawn by
    their text too, and rows equal in both give equal parts.  The plan holds one entry per distinct set of
    sources on the driver, whatever the number of documents.
    """
    spark = docs.sparkSession
    member = F.col(sources) if docs.schema[sources].dataType.typeName() == "array" else F.array(sources)
    member = F.when(F.size(member) > 0, F.array_sort(F.array_distinct(member))).otherwise(F.array(F.lit(None).cast("string")))
    sized = materialize(docs.select(
        F.col("doc_id").alias("doc_id"), F.to_json(member).alias("grp"),
        F.size(words(F.coalesce(F.col("text"), F.lit("")))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw")), "document-sizes")
    slice_of = F.pmod("draw", F.lit(SLICES))
    found = {tuple(json.loads(r.grp)): r for r in sized.groupBy("grp").agg(F.sum("size").alias("size")).collect()}
    groups = {g: r.size for g, r in found.items()}
    sizes = {s: sum(n for g, n in groups.items() if s in g) for s in {s for g in groups for s in g}}
    wanted = targets(sizes, weights, budget)
    given = cheapest_flow(groups, wanted)
    # One small row per set of sources, already held here: broadcast, so that no source's documents gather in one task.
    plan = F.broadcast(spark.createDataFrame(
        [(found[g].grp, list(g), sizes[g[0]], float(wanted[g[0]]),
          given[g] // n if n else 0, given[g] % n if n else 0) for g, n in groups.items()],
        "plan_grp string, sources array<string>, source_size long, target double, passes long, rest long"))
    slices = sized.groupBy("grp", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("grp").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edges = (slices.withColumn("upto", upto).join(plan, F.col("grp") == F.col("plan_grp"))
             .filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
             .select(F.col("grp").alias("edge_grp"), F.col("slice").alias("edge"), (F.col("rest") - F.col("upto") + F.col("words")).alias("open")))
    placed = (sized.join(plan, F.col("grp") == F.col("plan_grp")).join(F.broadcast(materialize(edges, "slice-edges")), F.col("grp") == F.col("edge_grp"), "left")
              .withColumn("slice", slice_of))
    in_order = Window.partitionBy("grp").orderBy("draw")
    before = F.coalesce(F.sum("size").over(in_order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.floor((F.col("open") - before) / F.count("*").over(in_order.rangeBetween(0, 0)))
    at_edge = placed.filter(F.col("slice") == F.col("edge")).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), share)))
    others = placed.filter(F.col("edge").isNull() | (F.col("slice") != F.col("edge"))).withColumn(
        "extra", F.when(F.col("slice") < F.col("edge"), F.col("size")).otherwise(0))
    return others.unionByName(at_edge).select(
        "doc_id", "sources", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``words_taken`` telling how much of each (over its size: repeated).

    Each row has its own share, also where ids repeat or are missing.  An earlier column ``words_taken`` is replaced.
    """
    docs = docs.drop("words_taken")
    taken = mix(keyed(docs)).filter("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("words_taken"))
    return docs.join(taken, content_key(docs) == taken["doc_id"]).select(*(docs[c] for c in docs.columns), "words_taken")
