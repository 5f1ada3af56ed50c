"""Remove passages of 13 words or more that an earlier document already has.

Runs of words get names in rounds: words are named by hash, then pairs of neighbours, pairs of those pairs, and
so on, until a name stands for the whole window.  Equal runs get equal names everywhere, so comparing the
names of windows compares the windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketstar.llm.exchange import bucket_bounds, consult, pack, unpack
from marketstar.llm.tokens import Words, covered, encode, mix

WINDOW = 13


def name_runs(symbols: np.ndarray, size: int) -> np.ndarray:
    """The name of every run of ``size`` symbols, by rounds of naming pairs of shorter runs."""
    if len(symbols) < size:
        return np.zeros(0, np.uint64)
    names, width = symbols, 1
    while width < size:
        step = min(width, size - width)
        names = mix(names[:-step] * np.uint64(0xD1342543DE82EF95) + mix(names[step:] + np.uint64(width + step)))
        width += step
    return names


class _Shard:
    """All windows of a shard: the distinct names in order, who has each first, and which windows are repeats within the shard."""

    def __init__(self, ids: np.ndarray, texts: list[str | None], size: int):
        self.words = Words(encode(texts))
        self.size = size
        bounds = self.words.bounds
        names = name_runs(self.words.hashes, size)
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(names)]
        self.at = np.flatnonzero(np.arange(len(names)) + size <= bounds[1:][text_of])
        names, self.owner = names[self.at], ids[text_of[self.at]]
        order = np.argsort(names, kind="stable")
        new = np.concatenate(([True], names[order][1:] != names[order][:-1])) if len(order) else np.zeros(0, bool)
        self.names = names[order][new]
        self.first = self.owner[order][new]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1


def _answer(payloads: list[bytes]) -> list[bytes]:
    names, owners = [], []
    for data in payloads:
        n = int.from_bytes(data[:8], "little") * 8 + 8
        names.append(unpack(data[8:n]))
        m = int.from_bytes(data[n:n + 8], "little") * 8 + n + 8
        owners.append(unpack(data[n + 8:m]).view(np.int64)[np.frombuffer(data[m:], np.uint32)])
    sizes = np.cumsum([len(x) for x in names])[:-1]
    names, owners = np.concatenate(names), np.concatenate(owners)
    order = np.argsort(names, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], names[order][1:] != names[order][:-1])))
    least = np.minimum.reduceat(owners[order], starts)
    earlier = np.empty(len(names), bool)
    earlier[order] = owners[order] > np.repeat(least, np.diff(np.append(starts, len(names))))
    return [np.packbits(x).tobytes() for x in np.split(earlier, sizes)]


def drop_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Mark every word covered by a ``size``-word window that also starts in a document with a smaller doc_id.

    Windows are judged on the input.  Returns doc_id, n_words, n_removed, kept_text (remaining words joined by
    blanks) and kept_sha256, one row per input row.  Null and empty texts have no words; rows that share a
    doc_id don't remove each other's words; rows without one come last.
    """
    def ask(ids: np.ndarray, texts: list, _: dict, n_buckets: int) -> Iterator[tuple[int, bytes]]:
        shard = _Shard(ids, texts, size)
        bounds = bucket_bounds(shard.names, n_buckets)
        for k in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[k], bounds[k + 1])
            table, place = np.unique(shard.first[part], return_inverse=True)
            yield int(k), b"".join((len(place).to_bytes(8, "little"), pack(shard.names[part]), len(table).to_bytes(8, "little"),
                                    pack(table), place.astype(np.uint32).tobytes()))

    def finish(ids: np.ndarray, texts: list, replies: dict[int, bytes], n_buckets: int) -> pd.DataFrame:
        shard = _Shard(ids, texts, size)
        bounds = bucket_bounds(shard.names, n_buckets)
        earlier = np.zeros(len(shard.names), bool)
        for k, reply in replies.items():
            n = bounds[k + 1] - bounds[k]
            earlier[bounds[k]:bounds[k + 1]] = np.unpackbits(np.frombuffer(reply, np.uint8), count=n)
        hit = earlier[shard.place] | (shard.owner > shard.first[shard.place])
        words = shard.words
        gone = covered(shard.at[hit], size, len(words.hashes))
        rows = []
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            stay = np.flatnonzero(~gone[a:b]) + a
            kept = b" ".join([words.buffer[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())])
            rows.append((b - a, b - a - len(stay), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text", "kept_sha256"]).assign(doc_id=ids)

    return consult(docs, [(ask, _answer)], finish, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")
