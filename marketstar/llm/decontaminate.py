"""Find benchmark passages in training documents with Wu-Manber multi-pattern search.

Every run of ten words of a benchmark item is a pattern.  Documents are normalised to lower-case
words with one blank between them, then scanned for all patterns at once: a table tells, for the
block of bytes under the scan position, how far the scan can jump without missing a pattern.  Where it
cannot jump, the block's bucket lists the patterns to compare byte by byte.  The scan runs in
many places of the buffer side by side, one numpy step for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.rows import keyed, without
from marketstar.llm.tokens import chunks, encode

WINDOW = 10
BLOCK_CHARS = 16_000_000
LANE = 4096
TABLE_BITS = 20

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normalise(text: str | None) -> bytes:
    """Lower-case words (letters, digits and all non-ASCII characters), each with a blank before and after."""
    found = encode([text])[0].translate(_WORD_BYTES).split()
    return b" " + b" ".join(found) + b" " if found else b""


def item_windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """The runs of ``size`` words of an item; an item with fewer words is one run, one without words none."""
    found = normalise(text).split()
    return {b" " + b" ".join(found[i:i + size]) + b" " for i in range(max(1, len(found) - size + 1))} if found else set()


class _Table:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: list[tuple[int, bytes]]):
        self.patterns = patterns
        self.least = min(len(p) for _, p in patterns)
        self.block = min(8, max(2, self.least // 2))
        self.mask = np.uint64(2 ** (8 * self.block) - 1)
        heads = np.frombuffer(b"".join(p[:self.least] + bytes(8) for _, p in patterns), np.uint8)
        width = self.least + 8
        self.shift = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.int32)
        view = _words_at(heads)
        rows = np.arange(len(patterns)) * width
        for end in range(self.block, self.least + 1):
            np.minimum.at(self.shift, self._slot(view[rows + end - self.block] & self.mask), self.least - end)
        suffix = view[rows + self.least - self.block] & self.mask
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (block * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def search(self, data: bytes, view: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (place, pattern number) of every occurrence."""
        last = len(data)
        at = np.arange(self.least, last + 1, LANE)
        stop = np.minimum(at + LANE, last + 1)
        while len(at):
            block = view[at - self.block] & self.mask
            jump = self.shift[self._slot(block)]
            if len(hit := np.flatnonzero(jump == 0)):
                lo = np.searchsorted(self.suffix, block[hit], "left")
                hi = np.searchsorted(self.suffix, block[hit], "right")
                for place, a, b in zip((at[hit] - self.least)[hi > lo].tolist(), lo[hi > lo].tolist(), hi[hi > lo].tolist()):
                    for k in self.order[a:b].tolist():
                        number, pattern = self.patterns[k]
                        if data.startswith(pattern, place):
                            yield place, number
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place as one number, without a copy."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class Matcher:
    """All patterns of some benchmark items, in tables by length so that short ones don't slow the long ones down."""

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW):
        owners: dict[bytes, set[str]] = {}
        for item, text in items:
            for window in item_windows(text, size):
                owners.setdefault(window, set()).update(() if item is None else (item,))
        self.owners = [sorted(x) for x in owners.values()]
        self.n_words = np.array([p.count(b" ") - 1 for p in owners], np.int64)
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for number, pattern in enumerate(owners):
            by_length.setdefault(min(len(pattern).bit_length(), 6), []).append((number, pattern))
        self.tables = [_Table(p) for p in by_length.values()]

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """Per text: number of words, the places of words inside an occurrence, and the items that occur."""
        data = encode(texts)
        for lo, hi in chunks(data):
            joined = b"\n".join([*data[lo:hi], b""]).translate(_WORD_BYTES)
            raw = np.frombuffer(joined, np.uint8)
            solid = raw != 32
            before = np.concatenate(([False], solid[:-1]))
            bounds = np.searchsorted(np.flatnonzero(solid & ~before), np.cumsum([0, *(len(d) + 1 for d in data[lo:hi])]))
            tight = b" " + raw[solid | before].tobytes()
            padded = np.frombuffer(tight + bytes(8), np.uint8)
            starts = np.flatnonzero((padded[:-1] == 32) & (padded[1:] != 32) & (padded[1:] != 0))
            view = _words_at(padded)
            found = np.array([x for t in self.tables for x in t.search(tight, view)], np.int64).reshape(-1, 2)
            first = np.searchsorted(starts, found[:, 0])
            last = first + self.n_words[found[:, 1]] - 1
            text_of = np.searchsorted(bounds, first, "right") - 1
            inside = last < bounds[text_of + 1]
            first, last, text_of, number = first[inside], last[inside], text_of[inside], found[inside, 1]
            change = np.zeros(len(starts) + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, last + 1, -1)
            hit = np.cumsum(change[:-1]) > 0
            items: dict[int, set[str]] = {}
            for t, n in set(zip(text_of.tolist(), number.tolist())):
                items.setdefault(t, set()).update(self.owners[n])
            for t in range(hi - lo):
                yield int(bounds[t + 1] - bounds[t]), np.flatnonzero(hit[bounds[t]:bounds[t + 1]]), sorted(items.get(t, ()))


def _scan(matcher, last: bool) -> Callable:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, hits, items = [], [], []
            for (n, places, found), old_hits, old_items in zip(matcher.value.find(list(batch["text"])), batch["hits"], batch["items"]):
                n_words.append(n)
                hits.append(np.union1d(places, old_hits).astype(np.int64) if len(old_hits) else places)
                items.append(sorted({*found, *old_items}))
            out = pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "hits": hits, "items": items})
            yield out if last else out.assign(text=batch["text"])
    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Search the whole text of every document for the windows of all benchmark items.

    Returns doc_id, n_words, hits (places of the words inside an occurrence) and items (ids of
    the items that occur, as sorted strings), one row per input row.  Null and empty texts have no words;
    equal items are all reported, and one without an id only by its hits.  The benchmark is broadcast in blocks of at most about ``block_chars``
    characters, each scanned in turn within one pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_chars + 1
    found = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"),
                        F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        matcher = spark.sparkContext.broadcast(Matcher([(r.item_id, r.text) for r in block], size))
        last = k == n_blocks - 1
        id_type = found.schema["doc_id"].dataType.simpleString()
        found = found.mapInPandas(_scan(matcher, last), f"doc_id {id_type}, n_words bigint, hits array<bigint>, items array<string>"
                                  + ("" if last else ", text string"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, unchanged.  Each row stands for itself, also where ids repeat or are missing."""
    return without(docs, find_benchmark(keyed(docs), benchmark).filter(F.size("hits") > 0).select("doc_id"))
