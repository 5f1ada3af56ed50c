"""Find credentials in text: known shapes by pattern, others by how random their characters are.

Long unbroken strings are candidates.  The alphabet is inferred (digits, hex, base32, base64 ...),
then three tests judge whether the string looks drawn at random from it: chi-squared for equal use
of the characters, the number of runs above and below the middle of the alphabet, and the serial
correlation of neighbours.  Ordinary words repeat letters more often than random ones do, and mostly join
letters that often stand together; the p-value of that evidence shrinks with length.  The
Benjamini-Hochberg rule over the candidates of a document that pass the tests for randomness keeps the share
of false finds low; paths, slugs and identifiers that fail them do not raise the bar for a key.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {
    "digits": _DIGITS, "hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "base32": _UPPER + "234567",
    "lower": _UPPER.lower(), "upper": _UPPER, "lower36": _DIGITS + _UPPER.lower(), "upper36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _UPPER.lower(), "base64": _UPPER + _UPPER.lower() + _DIGITS + "+/",
    "base64url": _UPPER + _UPPER.lower() + _DIGITS + "-_", "any": _UPPER + _UPPER.lower() + _DIGITS + "+/-_"}
_SETS = {name: (frozenset(a), {c: i for i, c in enumerate(a)}) for name, a in ALPHABETS.items()}

#: Chance that two characters of an ordinary string are equal, whatever its alphabet.
TEXT_COINCIDENCE = 0.065
#: Each letter with those that often follow it in words, and the least share of such pairs in ordinary strings.
_PAIRS = frozenset(g[0] + c for g in (
    "abcdgilmnprstuvy baelouy caehiklortu dadeiosu eacdefglmnprstvxy faefiloru ger haeiot iabcdefglmnoprstv ke ladefilostu "
    "mabeimop nacdefgiostu oabcdklmnoprstuw paeloprstuy qu racdegiklmnorstuy sacehiopstuy tacehioprstuy uabceilmnprst vae whio "
    "xet ygpw").split() for c in g[1:])
TEXT_PAIRS = 0.75
LEAST_RANDOM = 0.001
FALSE_SHARE = 0.01


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str) -> tuple[str, float, float]:
    """The inferred encoding, the least p-value of the three tests for randomness, and the p-value as ordinary text."""
    body = string.rstrip("=")
    name = next(n for n, (chars, _) in _SETS.items() if chars.issuperset(body))
    places = _SETS[name][1]
    size, n = len(places), len(body)
    counts = Counter(body).values()
    chi2 = sum(c * c for c in counts) * size / n - n
    # The cube root of a chi-squared value over its degrees of freedom is close to normal.
    spread = 2 / (9 * (size - 1))
    p_uniform = _upper_tail(((max(chi2, 0) / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    values = [places[c] for c in body]
    high = [2 * v >= size for v in values]
    a = sum(high)
    b = n - a
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    expected = 1 + 2 * a * b / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    p_runs = 2 * _upper_tail(abs(runs - expected) / math.sqrt(variance)) if variance > 0 else 0.0
    mean = sum(values) / n
    square = sum((v - mean) ** 2 for v in values)
    serial = sum((x - mean) * (y - mean) for x, y in zip(values, values[1:])) / square if square else 1.0
    p_serial = 2 * _upper_tail(abs(serial + 1 / n) * math.sqrt(n))
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) for c in counts) / 2
    text = TEXT_COINCIDENCE if size > 16 else 2.5 / size
    unlike_text = (text * pairs - equal) / math.sqrt(text * pairs * (1 - text))
    lower = body.lower()
    joined = [x + y for x, y in zip(lower, lower[1:]) if x.isalpha() and y.isalpha()]
    if joined:
        rare = TEXT_PAIRS * len(joined) - sum(p in _PAIRS for p in joined)
        unlike_text = (unlike_text + rare / math.sqrt(len(joined) * TEXT_PAIRS * (1 - TEXT_PAIRS))) / math.sqrt(2)
    p_text = _upper_tail(unlike_text)
    return name, min(p_uniform, p_runs, p_serial), p_text


def _mixed(string: str) -> bool:
    """Letters together with digits: what ordinary words and plain numbers lack."""
    return any(c.isdigit() for c in string) and any(c.isalpha() for c in string)


def find_random(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Random-looking strings outside the spans already ``taken``."""
    found = []
    taken = sorted(taken)
    starts = [s for s, _ in taken]
    reach = list(accumulate((e for _, e in taken), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if _mixed(m[0]) and not (before and reach[before - 1] > m.start()):
            _, p_random, p_text = randomness(m[0])
            if p_random >= LEAST_RANDOM:
                found.append((p_text, m.span()))
    found.sort()
    passed = max((k for k, x in enumerate(found, 1) if x[0] <= FALSE_SHARE * k / len(found)), default=0)
    return [span for _, span in found[:passed]]


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans as (start, number of the kind in ``KINDS``, end) in code points, in order."""
    if not isinstance(text, str) or not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += [(s, 3, e) for s, e in find_random(text, [(s, e) for s, _, e in spans])]
    return sorted(spans)


def scan(docs: DataFrame) -> DataFrame:
    """Every document's secrets: doc_id and spans, an array of (kind, start, end), one row per input row.

    Null and empty texts have none.  Repeated rows are scanned each.  Other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t)] for t in batch["text"]]})

    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: bigint, `end`: bigint>>")


def mask(text: str | None) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping spans become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]} removed]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with secrets masked in ``text`` and ``n_chars`` counted anew; null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask)

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(
        F.length("text").cast(docs.schema["n_chars"].dataType))) if "n_chars" in docs.columns else out
