"""Remove passages of 50 bytes or more that an earlier document already has, with suffix arrays.

Every 50-byte window is filed under the smallest hash of the short strings inside it, so equal windows
meet wherever they occur.  Neighbouring windows with the same file key travel as one piece of text.  A first
round finds the keys that more than one document has; only their pieces are sent in the second.  Equal pieces
are settled at once, and the others of a key form shards; each shard's suffixes are sorted by doubling (Larsson and Sadakane), their common
prefixes found with Kasai's rule, and windows that share 50 bytes compared by document.  Where one
key has more text than a shard holds, its shards are merged by binary search among their windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from marketstar.llm.exchange import OWN, bucket_bounds, consult, pack, unpack
from marketstar.llm.tokens import BASE, BASE_INVERSE, BYTE_CODES, chunks, covered, encode, mix, powers

WINDOW = 50
GRAM = 16
MOST_WINDOWS = 64
SHARD_BITS = 20
LANE = 64
ALL = np.uint64(2**64 - 1)

_NO_NUL = bytes([255, *range(1, 256)])


def cut(raw: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """File key, start, number of windows and content hash of every piece of a buffer.

    ``valid`` tells where windows may start.  All windows of a piece have the same smallest hash.
    """
    padded = np.concatenate([raw, np.zeros(WINDOW + 8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    grams = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    left = WINDOW - GRAM
    width = 1
    while left:
        step = min(width, left)
        grams = np.minimum(grams[:-step], grams[step:])
        left, width = left - step, width + step
    at = np.flatnonzero(valid)
    least = grams[at]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (np.diff(at) > 1)))
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % MOST_WINDOWS == 0
    first = np.flatnonzero(new)
    start, count = at[first], np.diff(np.append(first, len(at)))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(BASE, len(raw)), out=sums[1:])
    content = (sums[start + count + WINDOW - 1] - sums[start]) * powers(BASE_INVERSE, len(raw))[start]
    return mix(least[first]), start, count, mix(content + count.astype(np.uint64))


class _Shard:
    """All pieces of a shard of documents: the distinct ones by key, who has each first, and where each piece stands."""

    def __init__(self, ids: np.ndarray, texts: list[str | None]):
        data = encode(texts)
        self.raw = np.frombuffer(b"".join(data), np.uint8)
        self.bounds = np.cumsum([0, *map(len, data)])
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for lo, hi in chunks(data, 1 << 20):
            a, b = self.bounds[lo], self.bounds[hi]
            change = np.zeros(b - a + 1, np.int32)
            long = np.array([k for k in range(lo, hi) if len(data[k]) >= WINDOW], np.int64)
            if len(long):
                np.add.at(change, self.bounds[long] - a, 1)
                np.add.at(change, self.bounds[long + 1] - a - WINDOW + 1, -1)
                key, start, count, content = cut(self.raw[a:b], np.cumsum(change[:-1]) > 0)
                parts.append((key, start + a, count, content))
        key, self.start, self.count, content = map(np.concatenate, zip(*parts))
        self.owner = ids[np.searchsorted(self.bounds, self.start, "right") - 1] if len(key) else np.zeros(0, np.int64)
        order = np.lexsort((content, key))
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])
        self.pick = order[new]
        self.keys = key[self.pick]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1

    def send(self, wanted: np.ndarray) -> None:
        """Keep only the ``wanted`` of the distinct pieces."""
        self.pick, self.keys = self.pick[wanted], self.keys[wanted]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text of at most 2**SHARD_BITS bytes.

    Suffixes are first ranked by as many characters as fit a number.  Then each group of equals is sorted by the
    rank of what follows, which doubles the length compared; suffixes that stand alone are left in place.
    """
    n, bits = len(text), np.uint64(SHARD_BITS + 1)
    symbols = np.cumsum(np.bincount(text, minlength=256) > 0)
    width = int(symbols[-1]).bit_length()
    length = (63 - SHARD_BITS - 1) // width
    codes = np.concatenate([symbols[text], np.zeros(length, np.int64)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(length):
        key = (key << np.uint64(width)) | codes[k:k + n]
    low = (np.uint64(1) << bits) - np.uint64(1)
    rows = np.sort((key << bits) | np.arange(n, dtype=np.uint64))
    order, key = (rows & low).astype(np.int64), rows >> bits
    new = np.concatenate(([True], key[1:] != key[:-1]))
    starts = np.flatnonzero(new)
    rank = np.zeros(2 * n + length, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n))) + 1
    open_ = order[~(new & np.append(new[1:], True))]
    while len(open_):
        rows = np.sort((rank[open_].astype(np.uint64) << (bits + bits)) | (rank[np.minimum(open_ + length, n)].astype(np.uint64) << bits)
                       | open_.astype(np.uint64))
        at, pair = (rows & low).astype(np.int64), rows >> bits
        old = pair >> bits
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        places = np.arange(len(at))
        offset = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(group, places, 0))
        rank[at] = old.astype(np.int64) + offset
        open_ = at[~(new & np.append(new[1:], True))]
        length *= 2
    order = np.empty(n, np.int64)
    order[rank[:n] - 1] = np.arange(n)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, counted up to ``most``.

    By Kasai's rule a suffix shares at least one byte less than its left neighbour in the text did.  Many stretches
    of the text are followed side by side.
    """
    n = len(text)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, LANE)
    held = np.zeros(len(at), np.int64)
    for _ in range(LANE):
        on = at < n
        at, held = at[on], held[on]
        other = before[at]
        going = np.flatnonzero(other < n)
        while len(going):
            h = held[going]
            a, b = at[going] + h, other[going] + h
            going = going[(h < most) & (a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
            held[going] += 1
        held[other == n] = 0
        shared[at] = held
        at, held = at + 1, np.maximum(held - 1, 0)
    return shared[order]


class _Sorted:
    """The windows of some pieces in suffix order, grouped by their 50 bytes, with the smallest owner of each group."""

    def __init__(self, text: np.ndarray, counts: np.ndarray, owners: np.ndarray):
        self.text, self.counts = text, counts
        starts = np.cumsum(counts + WINDOW - 1) - counts - WINDOW + 1
        self.windows = _spread(starts, counts)
        order = suffix_order(text)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(common_prefixes(text, order) < WINDOW)
        _, first, self.group = np.unique(group[self.windows], return_index=True, return_inverse=True)
        self.owners = np.repeat(owners, counts)
        self.least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.group, self.owners)
        self.sample = self.windows[first]

    def strings(self) -> np.ndarray:
        """One window of each group, in order."""
        return np.ascontiguousarray(self.text[self.sample[:, None] + np.arange(WINDOW)]).view(f"S{WINDOW}").ravel()

    def masks(self) -> np.ndarray:
        """For each piece a bit per window that a smaller document has too."""
        hit = self.owners > self.least[self.group]
        piece = np.repeat(np.arange(len(self.counts)), self.counts)
        bit = np.arange(len(hit)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        out = np.zeros(len(self.counts), np.uint64)
        np.add.at(out, piece[hit], np.uint64(1) << bit[hit].astype(np.uint64))
        return out


def merge(shards: list[_Sorted]) -> None:
    """Let shards know of smaller owners in each other, by binary search of their windows."""
    strings = [s.strings() for s in shards]
    least = [s.least.copy() for s in shards]
    for a, mine in zip(shards, strings):
        for theirs, owners in zip(strings, least):
            at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
            same = theirs[at] == mine
            a.least[same] = np.minimum(a.least[same], owners[at[same]])


def _shared(payloads: list[bytes]) -> list[bytes]:
    """For each key whether another shard has it too."""
    keys = [unpack(data) for data in payloads]
    sizes = np.cumsum([len(k) for k in keys])[:-1]
    _, place, uses = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    return [np.packbits(x).tobytes() for x in np.split(uses[place] > 1, sizes)]


def _hashes(text: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each of the pieces that make up a text."""
    ends = np.cumsum(counts + WINDOW - 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * powers(BASE, len(text)), out=sums[1:])
    starts = ends - counts - WINDOW + 1
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(text))[starts] + counts.astype(np.uint64))


def _answer(payloads: list[bytes]) -> list[bytes]:
    """For each piece a bit per window that a smaller document has too."""
    keys, counts, owners, texts, contents = [], [], [], [], []
    for data in payloads:
        n, m = (int.from_bytes(data[k:k + 8], "little") for k in (0, 8))
        at = 16 + 8 * n
        keys.append(unpack(data[16:at]))
        table = unpack(data[at:at + 8 * m]).view(np.int64)
        owners.append(table[np.frombuffer(data[at + 8 * m:at + 8 * m + 4 * n], np.uint32)])
        at += 8 * m + 4 * n
        counts.append(np.frombuffer(data[at:at + n], np.uint8).astype(np.int64))
        texts.append(zstandard.decompress(data[at + n:]))
        contents.append(_hashes(np.frombuffer(texts[-1], np.uint8), counts[-1]))
    sizes = np.cumsum([len(k) for k in keys])[:-1]
    text = np.frombuffer(b"".join(texts), np.uint8)
    keys, counts, owners, contents = map(np.concatenate, (keys, counts, owners, contents))
    begins = np.cumsum(counts + WINDOW - 1) - counts - WINDOW + 1
    # Of equal pieces only the one of the smallest document needs a closer look.
    order = np.lexsort((contents, keys))
    keys, contents, sorted_owners = keys[order], contents[order], owners[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (contents[1:] != contents[:-1])))
    firsts = np.flatnonzero(new)
    least = np.minimum.reduceat(sorted_owners, firsts)
    piece = np.cumsum(new) - 1
    keys, counts, begins = keys[firsts], counts[order][firsts], begins[order][firsts]
    lengths = counts + WINDOW - 1
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    mixed = np.minimum.reduceat(least, edges[:-1]) < np.maximum.reduceat(least, edges[:-1])
    found = np.zeros(len(keys), np.uint64)
    room = 1 << SHARD_BITS

    def settle(batch: list[np.ndarray]) -> None:
        shards = [_Sorted(text[_spread(begins[p], lengths[p])], counts[p], least[p]) for p in batch]
        if len(shards) > 1:
            merge(shards)
        for p, shard in zip(batch, shards):
            found[p] = shard.masks()

    waiting, used = [], 0
    total = np.concatenate(([0], np.cumsum(lengths)))
    for a, b in zip(edges[:-1][mixed].tolist(), edges[1:][mixed].tolist()):
        size = total[b] - total[a]
        if size > room:
            cuts = np.searchsorted(total[a:b + 1] - total[a], np.arange(room - 128, size, room - 128)) - 1
            settle([p for p in np.split(np.arange(a, b), cuts) if len(p)])
            continue
        if used + size > room:
            settle([np.concatenate(waiting)])
            waiting, used = [], 0
        waiting.append(np.arange(a, b))
        used += size
    if waiting:
        settle([np.concatenate(waiting)])
    out = np.empty(len(order), np.uint64)
    out[order] = np.where(sorted_owners > least[piece], ALL, found[piece])
    return [x.tobytes() for x in np.split(out, sizes)]


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Strings are judged on the input, as UTF-8.  Returns doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept (remaining bytes) and kept_sha256, one row per input row.  Null and empty texts have no bytes; rows
    that share a doc_id don't remove each other's text; rows without one come last.
    """
    def ask_keys(ids: np.ndarray, texts: list, _: dict, n_buckets: int) -> Iterator[tuple[int, bytes]]:
        keys = np.unique(_Shard(ids, texts).keys)
        bounds = bucket_bounds(keys, n_buckets)
        for k in np.flatnonzero(np.diff(bounds)):
            yield int(k), pack(keys[bounds[k]:bounds[k + 1]] >> np.uint64(20))

    def ask_pieces(ids: np.ndarray, texts: list, replies: dict[int, bytes], n_buckets: int) -> Iterator[tuple[int, bytes]]:
        shard = _Shard(ids, texts)
        keys, first, place = np.unique(shard.keys, return_index=True, return_inverse=True)
        bounds = bucket_bounds(keys, n_buckets)
        shared = np.diff(np.append(first, len(shard.keys))) > 1
        for k, reply in replies.items():
            shared[bounds[k]:bounds[k + 1]] |= np.unpackbits(np.frombuffer(reply, np.uint8), count=bounds[k + 1] - bounds[k]).astype(bool)
        sent = shared[place]
        yield OWN, np.packbits(sent).tobytes()
        shard.send(sent)
        bounds = bucket_bounds(shard.keys, n_buckets)
        clean = np.frombuffer(shard.raw.tobytes().translate(_NO_NUL), np.uint8)
        squeeze = zstandard.ZstdCompressor(level=1)
        for k in np.flatnonzero(np.diff(bounds)):
            pick = shard.pick[bounds[k]:bounds[k + 1]]
            table, place = np.unique(shard.owner[pick], return_inverse=True)
            text = clean[_spread(shard.start[pick], shard.count[pick] + WINDOW - 1)]
            yield int(k), b"".join((
                len(pick).to_bytes(8, "little"), len(table).to_bytes(8, "little"), pack(shard.keys[bounds[k]:bounds[k + 1]] >> np.uint64(20)),
                pack(table), place.astype(np.uint32).tobytes(), shard.count[pick].astype(np.uint8).tobytes(), squeeze.compress(text.tobytes())))

    def finish(ids: np.ndarray, texts: list, replies: dict[int, bytes], n_buckets: int) -> pd.DataFrame:
        shard = _Shard(ids, texts)
        sent = np.flatnonzero(np.unpackbits(np.frombuffer(replies.pop(OWN), np.uint8), count=len(shard.keys)))
        bounds = bucket_bounds(shard.keys[sent], n_buckets)
        masks = np.zeros(len(shard.keys), np.uint64)
        for k, reply in replies.items():
            masks[sent[bounds[k]:bounds[k + 1]]] = np.frombuffer(reply, np.uint64)
        mask = masks[shard.place]
        mask[shard.owner > shard.owner[shard.pick][shard.place]] = ALL
        some = np.flatnonzero(mask)
        count = shard.count[some]
        windows = _spread(shard.start[some], count)
        bit = (windows - np.repeat(shard.start[some], count)).astype(np.uint64)
        hit = (np.repeat(mask[some], count) >> bit) & np.uint64(1) > 0
        gone = covered(windows[hit], WINDOW, len(shard.raw))
        rows = []
        for a, b in zip(shard.bounds[:-1], shard.bounds[1:]):
            out = gone[a:b]
            kept = shard.raw[a:b][~out].tobytes()
            rows.append((b - a, b - a - len(kept), int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)), kept,
                         hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]).assign(doc_id=ids)

    return consult(docs, [(ask_keys, _shared), (ask_pieces, _answer)], finish,
                   "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
