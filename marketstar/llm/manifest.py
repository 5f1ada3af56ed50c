"""A Merkle manifest: one digest that vouches for every row of a table, and a short proof for each row.

Rows are leaves of one tree per group (a language, say), and the groups' tops are leaves of a last tree.  Every run of
``FAN_OUT`` neighbours has a parent, the digest of the run's digests one after the other.

A block of neighbouring nodes keeps each of its levels as one text of hexadecimal digests.  A fixed-width piece of that text,
hashed, is a parent; the pieces that flank a node in its run are its siblings.  The tops of all blocks are the nodes
of the next round, so no task ever holds more than a block, and a corpus a thousand times larger takes one round more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators.numbering import with_positions
from marketstar.session import materialize

FAN_OUT = 2
#: Levels that one block spans.
BLOCK_LEVELS = 10
BLOCK = FAN_OUT ** BLOCK_LEVELS
#: Letters of a digest.
WIDTH = 64
_SIBLINGS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The top of the tree that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _levels(digests: Column, size: Column) -> Column:
    """All levels of a block whose tree has ``size`` nodes at the block's first level."""
    def add_parents(levels: Column, step: Column) -> Column:
        level = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN_OUT * WIDTH)).cast("int"))
        parents = F.transform(runs, lambda k: F.sha2(F.substring(level, k * FAN_OUT * WIDTH + 1, F.lit(FAN_OUT * WIDTH)), 256))
        # A block at the end of a tree climbs as high as the others, even if it has only one node left.
        return F.when(size > F.pow(F.lit(FAN_OUT), step), F.concat(levels, F.array(F.array_join(parents, "").cast("binary")))).otherwise(levels)

    # Bytes, because their pieces are found without counting letters from the start.
    return F.aggregate(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1)), F.array(F.array_join(digests, "").cast("binary")), add_parents)


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node in its run, on every level below the block's top."""
    def flanks(level: Column, step: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(FAN_OUT), step)).cast("int")
        first = own - own % FAN_OUT
        piece = lambda start, n: F.substring(level, start * WIDTH + 1, n * WIDTH).cast("string")
        return F.struct(piece(first, own - first).alias("left"), piece(own + 1, first + FAN_OUT - 1 - own).alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes`` (tree, size: its nodes, place from 0, digest, row: anything).

    Returns the blocks, each with the siblings ``above`` its own top, and the tops (tree, top).
    """
    blocks = materialize(
        nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        .withColumn("levels", _levels(F.col("nodes.digest"), F.col("size"))), "manifest-blocks")
    tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                         F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("int").alias("row"))
    if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return blocks.withColumn("above", F.array().cast(_SIBLINGS)), tops.select("tree", F.col("digest").alias("top"))
    upper, tops = _grow(tops)
    above = _opened(upper).select("tree", F.col("place").alias("block"), F.col("siblings").alias("above"))
    return blocks.join(above, ["tree", "block"]), tops


def _opened(blocks: DataFrame, *more: str) -> DataFrame:
    """The nodes of the blocks again, each with all its siblings from the bottom to the top."""
    nodes = F.transform("nodes", lambda n: F.struct(
        n["place"].alias("place"), n["digest"].alias("digest"), n["row"].alias("row"),
        F.concat(_siblings(F.col("levels"), n["place"] % BLOCK), F.col("above")).alias("siblings")))
    return blocks.select("tree", *more, F.inline(nodes))


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Build the manifest over the digests in column ``leaf`` and give every row its proof.

    Leaves stand by ``order`` in the tree of their ``group``, and groups by their value; nulls come first and are a group of
    their own.  Rows of one place in the order stand by their digest, so repeated rows never change the outcome.
    Returns ``row``, the whole input row, with subroot (the top of its group), root and siblings: for every level from the leaf
    to the root the digests to the left and the right in its run.  An empty table gives no rows.
    """
    keyed = rows.select(F.col(group).alias("group"), F.col(order).alias("rank"), F.col(leaf).alias("digest"),
                        F.monotonically_increasing_id().alias("copy"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    placed = with_positions(keyed, [F.col("group").asc_nulls_first(), F.col("rank").asc_nulls_first(), F.col("digest"), F.col("copy")])
    groups = placed.groupBy(F.col("group").alias("name")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    blocks, tops = _grow(placed.join(groups, F.col("group").eqNullSafe(F.col("name")))
                         .select("tree", "size", (F.col("position") - F.col("tree")).alias("place"), "digest", "row"))
    ranked = with_positions(tops, [F.col("tree")])
    upper, root = _grow(ranked.select(F.lit(0).alias("tree"), F.col("position_total").alias("size"), (F.col("position") - 1).alias("place"),
                                      F.col("top").alias("digest"), F.col("tree").alias("row")))
    found = root.first()
    groups = _opened(upper).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("siblings").alias("higher"))
    whole = blocks.join(groups, "tree").withColumn("above", F.concat("above", "higher"))
    return _opened(whole, "subroot").select("row", "subroot", F.lit(found and found["top"]).cast("string").alias("root"), "siblings")


def verify(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
           group: str = "lang", order: str = "doc_id", received: str = "received") -> DataFrame:
    """Check received copies of rows against the manifest of the rows themselves.

    ``received`` is a column of ``docs`` that holds a struct with the same ``fields``, as they came back from elsewhere.
    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings), folded_root (the root that the received
    copy leads to) and verified (whether that is the root).
    """
    leaves = docs.select("doc_id", F.col(group).alias("group"), F.col(order).alias("rank"), digest(*(F.col(f) for f in fields)).alias("leaf"),
                         digest(*(F.col(received)[f] for f in fields)).alias("copy"))
    proven = prove(leaves, "leaf", "group", "rank")
    beside = F.transform("siblings", lambda s: F.concat(s["left"], s["right"]))
    return (proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                          fold(F.col("row.copy"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
