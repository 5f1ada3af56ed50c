"""Exact Jaccard join of documents on word n-grams, by parity sketches.

A document is its set of n-grams.  Sets of similar size are dealt into the same number of parts by a
hash of the n-gram, and each part keeps the parity (XOR) of its members' hashes.  One n-gram that only one
of two documents has changes one part at most, so the number of parts that differ never exceeds
the size of the symmetric difference.  With one part more than the largest difference that the
threshold allows, two linked documents agree in at least one part.

Documents with equal sets are one set from the start.  Sets meet on equal parts: first each with one set of
the part, then, where a part still holds sets of several groups, every set with those of the other groups whose
sketches are near enough.  Every pair that meets is verified on its whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.rows import numbered
from marketstar.llm.tokens import Words, chunks, encode, mix, windows
from marketstar.operators.components import connected_components
from marketstar.session import materialize

BAND_RATIO = 1.65
HASH_BITS = 48
#: From so many parts on, the chance that all parts with members differ while an empty one agrees is nil.
ENOUGH_PARTS = 24
#: 64-bit words of the sketch that is compared before texts are.
SKETCH_WORDS = 16
#: Documents with equal sets are dealt over so many tasks.
SALTS = 16
#: Members of one part that a task compares with all the others.
SLICE = 1024


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return np.array(edges)


EDGES = _band_edges()


def shingle_sets(data: list[bytes], size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts: first and last text, and each distinct n-gram's text number and hash, in order."""
    for lo, hi in chunks(data):
        for a in range(lo, hi, 1 << (63 - HASH_BITS)):
            b = min(hi, a + (1 << (63 - HASH_BITS)))
            words = Words(data[a:b], lower=True)
            counts = np.diff(words.bounds)
            grams = windows(words.hashes, size)
            text_of = np.repeat(np.arange(b - a), counts)[:len(grams)]
            inside = np.arange(len(grams)) + size <= words.bounds[1:][text_of]
            few = np.flatnonzero((counts > 0) & (counts < size))
            whole = np.array([windows(words.hashes[words.bounds[t]:words.bounds[t + 1]], counts[t])[0] for t in few], np.uint64)
            owner = np.concatenate([text_of[inside], few]).astype(np.uint64)
            hashes = np.concatenate([grams[inside], whole]) >> np.uint64(64 - HASH_BITS)
            packed = np.unique((owner << np.uint64(HASH_BITS)) | hashes)
            yield a, b, (packed >> np.uint64(HASH_BITS)).astype(np.int64), packed & np.uint64((1 << HASH_BITS) - 1)


def part_keys(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all parts of all texts of a range, with the text each belongs to."""
    own = np.searchsorted(EDGES, sizes, "right") - 1
    keys, owners = [], []
    for up in range(len(EDGES) - 1):
        band = np.minimum(own + up, len(EDGES) - 2)
        # The smaller of two linked texts may lie in a lower band than the larger, so it looks in all that the larger can be in.
        active = (sizes > 0) & ((up == 0) | (own + up == band) & (100 * sizes >= percent * EDGES[band]))
        if not active.any():
            break
        parts = (100 - percent) * 2 * (EDGES[band + 1] - 1) // (100 + percent) + 1
        for level in range(4):
            if not active.any():
                break
            on = active[owner]
            text, h = owner[on], hashes[on]
            first = np.cumsum(np.where(active, parts, 0)) - parts
            spread = mix(h + np.uint64(level * 7919 + 1))
            slot = first[text] + ((spread >> np.uint64(34)) * parts[text].astype(np.uint64) >> np.uint64(30)).astype(np.int64)
            order = np.argsort(slot, kind="stable")
            slot, text, spread = slot[order], text[order], spread[order]
            at = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
            parity = np.bitwise_xor.reduceat(spread, at)
            place = (slot[at] - first[text[at]]).astype(np.uint64)
            keys.append(mix(parity ^ mix(place * np.uint64(1024) + (band[text[at]] * 4 + level).astype(np.uint64))))
            owners.append(text[at])
            full = np.bincount(text[at], minlength=len(sizes))
            active = active & (full < parts) & (parts < ENOUGH_PARTS)
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def set_ids(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One value per text that depends on its set of n-grams only; 0 for an empty set."""
    ids = np.zeros(len(sizes), np.uint64)
    if len(owner):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        ids[owner[starts]] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), starts))
    return ids.view(np.int64)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles (number of distinct n-grams), set_id and a parity sketch of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi, owner, hashes in shingle_sets(encode(batch["text"]), size):
                sizes = np.bincount(owner, minlength=hi - lo)
                spread = mix(hashes + np.uint64(2))
                sketch = np.zeros((hi - lo) * SKETCH_WORDS, np.uint64)
                word = (spread >> np.uint64(32)).astype(np.int64) % SKETCH_WORDS
                np.bitwise_xor.at(sketch, owner * SKETCH_WORDS + word, np.uint64(1) << (spread & np.uint64(63)))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[lo:hi].array, "n_shingles": sizes,
                                    "set_id": set_ids(owner, hashes, sizes),
                                    "sketch": list(sketch.view(np.int64).reshape(-1, SKETCH_WORDS))})

    return docs.mapInPandas(run, "doc_id bigint, n_shingles bigint, set_id bigint, sketch array<bigint>")


def shared_parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Parts in which different sets agree: key, set_id, and center, the smallest set_id of the key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi, owner, hashes in shingle_sets(encode(batch["text"]), size):
                sizes = np.bincount(owner, minlength=hi - lo)
                keys, owners = part_keys(owner, hashes, sizes, percent)
                found = pd.DataFrame({"key": keys.view(np.int64), "set_id": set_ids(owner, hashes, sizes)[owners]})
                yield found.drop_duplicates()

    keys = docs.mapInPandas(run, "key bigint, set_id bigint")
    same = Window.partitionBy("key")
    return (keys.withColumn("center", F.min("set_id").over(same)).withColumn("last", F.max("set_id").over(same))
            .filter("center != last").select("key", "set_id", "center").distinct())


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (center, doc_id) whose n-gram sets reach the threshold, counted on the whole texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = encode(batch["center_text"]), encode(batch["text"])
            linked = np.zeros(len(batch), bool)
            for lo, hi in chunks([a + b for a, b in zip(left, right)]):
                known: dict[bytes, np.ndarray] = {}
                for i in range(lo, hi):
                    if left[i] == right[i]:
                        linked[i] = True
                        continue
                    a, b = (known[t] if t in known else known.setdefault(t, _shingles(t, size)) for t in (left[i], right[i]))
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked[i] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.loc[linked, ["center", "doc_id"]]

    # The same columns on both joins let Spark shuffle the texts once.
    other = pairs.hint("merge").join(docs, "doc_id").select(
        "center", F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    both = other.hint("merge").join(docs, F.col("center") == F.col("doc_id"))
    return both.select("center", F.col("other").alias("doc_id"), F.col("text").alias("center_text"),
                       F.col("other_text").alias("text")).mapInPandas(run, "center bigint, doc_id bigint")


def _shingles(text: bytes, size: int) -> np.ndarray:
    hashes = Words([text], lower=True).hashes
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def first_of_set(known: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id, n_shingles and first_id, the smallest doc_id with an equal set, of every row."""
    copied = sets.filter("n_docs > 1").select(
        "set_id", "n_shingles", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = known.select("doc_id", "n_shingles", "set_id", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(copied, ["set_id", "n_shingles", "salt"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id"))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether size and sketch let two sets reach the threshold.

    The bits in which two sketches differ never outnumber the n-grams that only one of the sets has.
    """
    n, m = a["n_shingles"], b["n_shingles"]
    differ = sum((F.bit_count(a["sketch"][k].bitwiseXOR(b["sketch"][k])) for k in range(SKETCH_WORDS)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def near_a_hub(open_parts: DataFrame, percent: int) -> DataFrame:
    """Pairs (center, doc_id) of different groups: every part's members with one of them, drawn anew for each part."""
    drawn = F.min_by(F.struct("component", "member"), F.xxhash64("key", "member.doc_id"))
    hubs = open_parts.groupBy("key").agg(drawn.alias("hub"))
    return (open_parts.join(hubs, "key").filter("component != hub.component")
            .select(F.col("hub.member").alias("hub"), "member").filter(_may_link(F.col("hub"), F.col("member"), percent))
            .select(F.col("hub.doc_id").alias("center"), F.col("member.doc_id").alias("doc_id")).distinct())


def near_each_other(open_parts: DataFrame, percent: int) -> DataFrame:
    """All pairs (center, doc_id) of different groups that share a part and may link.

    A part with many members is compared in slices: each holds up to about SLICE of them and meets all.
    """
    slices = F.floor(F.col("n") / SLICE).cast("int") + 1
    a = open_parts.select("key", F.pmod(F.xxhash64("member.doc_id"), slices).cast("int").alias("slice"),
                          F.col("member").alias("a"), F.col("component").alias("a_group"))
    b = open_parts.select("key", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
                          F.col("member").alias("b"), F.col("component").alias("b_group"))
    near = (F.col("a_group") < F.col("b_group")) & _may_link(F.col("a"), F.col("b"), percent)
    return a.join(b, ["key", "slice"]).filter(near).select(
        F.col("a.doc_id").alias("center"), F.col("b.doc_id").alias("doc_id")).distinct()


def _relabel(rows: DataFrame, merged: DataFrame) -> DataFrame:
    to = merged.select(F.col("id").alias("component"), F.col("component").alias("merged"))
    return rows.join(to, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links, one row per input
    row.  Words are compared with A-Z lower-cased.  A text with fewer words is one n-gram as a whole; null and
    empty texts are linked with nothing.  doc_id must be an integer; rows that share one are one document
    to the links, and rows without one are linked with nothing.
    """
    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    known = materialize(profiles(slim, size), "set-profiles")
    slim = slim.filter("doc_id is not null")
    sets = materialize(known.filter("doc_id is not null and n_shingles > 0").groupBy("set_id", "n_shingles")
                       .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")), "distinct-sets")
    placed = materialize(first_of_set(known, sets), "first-of-set")
    # One document speaks for all with the same set, so copies never crowd a part.  There are about as many sets as documents,
    # too many to broadcast.
    speakers = slim.hint("merge").join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    parts = materialize(shared_parts(speakers, size, percent), "shared-parts")

    # One pair per set and part is enough to join most groups.
    first = sets.select("set_id", F.col("first_id").alias("doc_id"))
    centers = sets.select(F.col("set_id").alias("center"), F.col("first_id").alias("center_id"))
    pairs = materialize(parts.filter("set_id != center").select("set_id", "center").distinct().join(first, "set_id")
                        .join(centers, "center").select(F.col("center_id").alias("center"), "doc_id"), "candidate-pairs")
    repeated = known.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).filter("a != b")
    one_id = placed.join(repeated, "doc_id", "left_semi").select(F.col("first_id").alias("center"), "doc_id")
    groups = materialize(connected_components(verified(pairs, slim, size, percent).union(one_id)), "groups")

    # What is left are links between sets that no center joins.  A random hub per part joins sets with many links
    # to another group, so that few pairs remain for the last step.
    members = materialize(parts.select("key", "set_id").join(first, "set_id").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "part-members")
    divided = (members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
               .filter("least != most and n > 2").select("key", "n"))
    open_parts = materialize(members.join(divided, "key").join(known.select("doc_id", "n_shingles", "sketch"), "doc_id").select(
        "key", "n", "component", F.struct("doc_id", "n_shingles", "sketch").alias("member")), "open-parts")
    placed = placed.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    for choose in (near_a_hub, near_each_other):
        more = materialize(choose(open_parts, percent), "candidate-pairs")
        wanted = more.select("doc_id").union(more.select("center")).distinct()
        late = verified(more, slim.join(wanted, "doc_id", "left_semi"), size, percent)
        group_of = open_parts.select(F.col("member.doc_id").alias("doc_id"), "component").distinct()
        merged = materialize(connected_components(
            late.join(group_of, "doc_id").select("center", F.col("component").alias("b"))
            .join(group_of.withColumnRenamed("doc_id", "center"), "center").select(F.col("component").alias("a"), "b")), "merged-groups")
        open_parts, placed = _relabel(open_parts, merged), _relabel(placed, merged)
    return placed.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def keep_one_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest doc_id stays.

    Every row counts by its own text, so rows that repeat a doc_id or have none are copies like others.  Of texts
    without words, which have no near copies, one stays for each doc_id, and all without a doc_id.
    """
    rows = numbered(docs)
    links = link_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), size, percent).select(
        F.col("doc_id").alias("row"), "n_shingles", "component_id")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (links.join(rows.select("row", "doc.doc_id"), "row")
            .groupBy(F.when(by_id, F.col("doc_id")).alias("same_id"), F.when(~by_id, F.col("component_id")).alias("group"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")
