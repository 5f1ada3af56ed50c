"""Vectorised word hashing shared by the text operators.

Texts of a batch are joined into one byte buffer and hashed with numpy, so no Python code runs
per word.  Words are runs of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return.  Equal words get equal 64-bit hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20

_RNG = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)

_KEEP = bytes(32 if b in BLANKS else b for b in range(256))
_LOWER = bytes(32 if b in BLANKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def encode(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def chunks(data: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into ranges of about ``limit`` bytes, so buffers stay small; a longer text is a range of its own."""
    lo = size = 0
    for i, item in enumerate(data):
        if i > lo and size + len(item) > limit:
            yield lo, i
            lo, size = i, 0
        size += len(item)
    if lo < len(data):
        yield lo, len(data)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call up to the usual chunk size."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, 1024)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 2 * CHUNK_BYTES:
            _POWERS[base] = known
    return known[:n]


class Words:
    """Hashes and places of all words of some texts.

    ``hashes`` holds one value per word, ``bounds`` the number of words before each text (and all
    words last), ``starts`` and ``ends`` byte places in ``buffer``.
    """

    def __init__(self, data: Sequence[bytes], lower: bool = False):
        self.buffer = b" ".join([*data, b""]).translate(_LOWER if lower else _KEEP)
        raw = np.frombuffer(self.buffer, np.uint8)
        solid = np.concatenate(([False], raw != 32, [False]))
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw] * powers(BASE, len(raw)), out=sums[1:])
        spans = sums[self.ends] - sums[self.starts]
        spans *= powers(BASE_INVERSE, len(raw) + 1)[self.starts]
        self.hashes = mix(spans)
        offsets = np.cumsum([0, *(len(d) + 1 for d in data)])
        self.bounds = np.searchsorted(self.starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive values, by its first place."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD1342543DE82EF95)
        out += hashes[k : k + len(out)]
    return mix(out + np.uint64(size))


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` that begins at one of ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, length), -1)
    return np.cumsum(change[:-1]) > 0
