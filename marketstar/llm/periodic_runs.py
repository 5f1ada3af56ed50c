"""Runs: passages that repeat themselves back to back, such as a sentence that a model or a scraper got stuck on.

A run is a stretch of words with a period: words that many places apart are equal, over at least two periods, and the words next
to the stretch would break it.

Method: a suffix automaton of the words, whose links form a tree.  Word by word, the path from the whole text so far up to the
root takes the colour of the current place, as a link-cut tree does on access.  Each piece of the path with one old colour tells
where its longest string ended last.  If that place is no further back than the string is long, the string overlaps or touches its
earlier self: a square, which is then extended to its run.  The cost is near linear in the number of words, however
they repeat.

Only words inside a repeated sequence of half the least length can belong to a run, so the automaton is built over those stretches alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.tokens import Words, chunks, covered, encode, mix, windows

#: Words that a run has at least.
LEAST_WORDS = 12


class SuffixAutomaton:
    """All substrings of a sequence: ``length`` of each state's longest string, ``link`` to its next shorter state, ``ends`` of the prefixes."""

    def __init__(self, symbols: Sequence[int]):
        self.length, self.link, self.ends = [0], [-1], []
        length, link = self.length, self.link
        following: list[dict[int, int]] = [{}]
        last = 0
        for n, symbol in enumerate(symbols, 1):
            new = len(length)
            length.append(n)
            following.append({})
            at = last
            while at >= 0 and symbol not in following[at]:
                following[at][symbol] = new
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                target = following[at][symbol]
                if length[target] == length[at] + 1:
                    link.append(target)
                else:
                    copy = new + 1
                    link.append(copy)
                    length.append(length[at] + 1)
                    following.append(following[target].copy())
                    link.append(link[target])
                    link[target] = copy
                    while at >= 0 and following[at].get(symbol) == target:
                        following[at][symbol] = copy
                        at = link[at]
            last = new
            self.ends.append(new)


class ColouredPaths:
    """A tree whose paths to the root are recoloured one after the other.

    Paths of one colour are kept as splay trees ordered by depth (``upper`` and ``lower`` children), with the colour at their root.
    """

    def __init__(self, parents: Sequence[int]):
        self.parent = list(parents)
        self.upper, self.lower, self.colour = ([-1] * len(self.parent) for _ in range(3))

    def _rotate(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        p = parent[x]
        g = parent[p]
        if upper[p] == x:
            inner = upper[p] = lower[x]
            lower[x] = p
        else:
            inner = lower[p] = upper[x]
            upper[x] = p
        if inner >= 0:
            parent[inner] = p
        if g >= 0:
            if upper[g] == p:
                upper[g] = x
            elif lower[g] == p:
                lower[g] = x
        parent[p] = x
        parent[x] = g

    def _splay(self, x: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        top = x
        while (p := parent[x]) >= 0 and (upper[p] == x or lower[p] == x):
            top, g = p, parent[p]
            if g >= 0 and (upper[g] == p or lower[g] == p):
                top = g
                self._rotate(p if (upper[g] == p) == (upper[p] == x) else x)
            self._rotate(x)
        self.colour[x] = self.colour[top]

    def recolour(self, x: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``x`` to the root a new colour; the (deepest node, old colour) of each piece that had one."""
        parent, lower, colours = self.parent, self.lower, self.colour
        pieces, below, at = [], -1, x
        while at >= 0:
            self._splay(at)
            old = colours[at]
            if lower[at] >= 0:
                colours[lower[at]] = old
            lower[at] = below
            if old >= 0:
                pieces.append((at, old))
            below, at = at, parent[at]
        self._splay(x)
        colours[x] = colour
        return pieces


def find_runs(symbols: Sequence[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` symbols as (start, length, smallest period), in order of start, then period."""
    automaton = SuffixAutomaton(symbols)
    paths, length = ColouredPaths(automaton.link), automaton.length
    found, reached = [], {}
    for end, state in enumerate(automaton.ends):
        for node, earlier in paths.recolour(state, end):
            period = end - earlier
            if period <= length[node] and reached.get(period, -1) < end:
                stop = end + 1
                while stop < len(symbols) and symbols[stop] == symbols[stop - period]:
                    stop += 1
                reached[period] = stop - 1
                start = earlier - length[node] + 1
                if stop - start >= least:
                    found.append((start, stop - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(hashes: np.ndarray, bounds: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of words, none across ``bounds``, outside of which no run can have a word.

    A run is at least twice as long as its period, so it consists of equal sequences of half the least length, both inside it.
    """
    size = max((least + 1) // 2, 1)
    grams = windows(hashes, size)
    at = np.arange(len(grams))
    area = np.searchsorted(bounds, at, "right")
    at = at[at + size <= bounds[np.minimum(area, len(bounds) - 1)]]
    starts = ends = np.zeros(0, np.int64)
    known = -1
    # Equal sequences must lie in one stretch, which may split stretches again.  Stopping early only leaves more to search.
    for _ in range(8):
        if len(at) in (0, known):
            break
        known = len(at)
        keys = mix(grams[at] + mix(area[at].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
        at = np.sort(at[order[same[1:] | same[:-1]]])
        inside = np.concatenate(([False], covered(at, size, len(hashes)), [False]))
        edge = inside[1:] != inside[:-1]
        edge[bounds] |= inside[bounds] & inside[bounds + 1]
        cuts = np.flatnonzero(edge)
        opening = inside[cuts + 1]
        starts, ends = cuts[opening], cuts[np.flatnonzero(opening) + 1]
        area = np.searchsorted(starts, np.arange(len(grams)), "right")
    return [(int(s), int(e)) for s, e in zip(starts, ends) if e - s >= least]


def text_runs(texts: Sequence[str | None], least: int = LEAST_WORDS) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Per text: number of words, its runs, and the words that are left when each run keeps only its first period."""
    data = encode(texts)
    for lo, hi in chunks(data):
        words = Words(data[lo:hi])
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in _repetitive(words.hashes, words.bounds, least):
            text = int(np.searchsorted(words.bounds, start, "right")) - 1
            numbers: dict[bytes, int] = {}
            # Numbered by the words themselves, so a clash of hashes makes no run.
            symbols = [numbers.setdefault(words.buffer[a:b], len(numbers))
                       for a, b in zip(words.starts[start:end].tolist(), words.ends[start:end].tolist())]
            first = start - int(words.bounds[text])
            runs.setdefault(text, []).extend((first + s, n, p) for s, n, p in find_runs(symbols, least))
        for k in range(hi - lo):
            listed, left = runs.get(k, []), data[lo + k].split()
            n_words = len(left)
            if listed:
                stay = np.ones(n_words, bool)
                for s, n, p in listed:
                    stay[s + p:s + n] = False
                left = [left[i] for i in np.flatnonzero(stay)]
            yield n_words, listed, b" ".join(left)


def collapse(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every whole text and what is left without their repetitions.

    Returns doc_id, n_words, runs (start in words, length, period) and kept_text, the words left joined by blanks, one row per
    input row.  A null text has no words; repeated rows are searched each; other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(text_runs(list(batch["text"]), least))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [n for n, _, _ in found],
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for _, runs, _ in found],
                "kept_text": [kept.decode("utf-8", "surrogatepass") for _, _, kept in found]})

    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                                 "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept_text string")


def digest_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every text as figures: their number, the longest one, and digests of all runs and of the text without repetitions."""
    found = collapse(docs, least)
    # The greatest length wins, then the smallest start and period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
