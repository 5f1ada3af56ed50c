"""Identify languages with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product of its letters' vectors,
each rotated by its place in the run; a text is the sum over its runs, and a language the sum over its texts.
Similar letter statistics give vectors at a small angle, so a text gets the language with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
CLASSES = 251
CHUNK_CHARS = 1 << 20
#: About so many texts of each language are learned from, chosen by a hash of the document id.
TEXTS_PER_LANGUAGE = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The class of every code point: 0 for what is no letter, else 1 to CLASSES, equal for both cases."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            out[code] = 1 + ord(chr(code).lower()[0]) % CLASSES
    return out


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """A vector for every class; class 0 stands for the gap between words."""
    return np.random.Generator(np.random.PCG64(7)).choice(np.array([-1, 1], np.float32), (CLASSES + 1, DIMENSIONS))


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector of unit length per text; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    lo = 0
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and hi - lo < 512 and (hi == lo or size + len(texts[hi] or "") <= CHUNK_CHARS):
            size += len(texts[hi] or "")
            hi += 1
        out[lo:hi] = _sum_runs([t or "" for t in texts[lo:hi]])
        lo = hi
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def _sum_runs(texts: list[str]) -> np.ndarray:
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kind = letters()[codes]
    # Only the first of several gaps in a row counts.
    kept = (kind > 0) | np.concatenate(([True], kind[:-1] > 0))
    kind, owner = kind[kept].astype(np.int64), owner[kept]
    present = np.flatnonzero(np.bincount(kind, minlength=CLASSES + 1))
    rank = np.zeros(CLASSES + 1, np.int64)
    rank[present] = np.arange(len(present))
    code = rank[kind]
    n = len(present)
    runs = (code[:-2] * n + code[1:-1]) * n + code[2:]
    runs, owner = runs[owner[:-2] == owner[2:]], owner[:-2][owner[:-2] == owner[2:]]
    seen = np.zeros(n**3, bool)
    seen[runs] = True
    known = np.flatnonzero(seen)
    place = np.zeros(n**3, np.int32)
    place[known] = np.arange(len(known))
    runs = place[runs]
    vectors = letter_vectors()[present]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = 4096
    for lo in range(0, len(known), step):
        part = known[lo:lo + step]
        bound = np.roll(vectors, 2, axis=1)[part // (n * n)] * np.roll(vectors, 1, axis=1)[part // n % n] * vectors[part % n]
        on = (runs >= lo) & (runs < lo + step)
        counts = np.bincount(owner[on] * len(part) + runs[on] - lo, minlength=len(texts) * len(part))
        total += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return total


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages in order and their vectors, from the columns doc_id, text and lang.

    Rows without text or language are left out.  The driver gets one vector per language and task.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(list(batch["text"]))
            for lang, places in batch.groupby("lang").indices.items():
                total[lang] = total.get(lang, 0) + vectors[places].sum(axis=0, dtype=np.float64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "dim": np.arange(DIMENSIONS), "value": vector})

    found = (rows.filter(draw < share[F.col("lang")]).mapInPandas(sums, "lang string, dim int, value double")
             .groupBy("lang", "dim").agg(F.sum("value").alias("value")).toPandas())
    table = found.pivot(index="lang", columns="dim", values="value").sort_index()
    profiles = table.to_numpy(np.float32)
    return list(table.index), profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, 0 to 1) of every row, from its whole text alone.

    Null texts and texts without letters are ``und`` with score 0; a tie goes to the first language.
    """
    slim = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(list(batch["text"]))
            cosine = vectors @ profiles.T if languages else np.zeros((len(batch), 1), np.float32)
            names = np.array(languages or [UNKNOWN], object)[cosine.argmax(axis=1)]
            lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in batch["text"]], bool)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": np.where(lettered, names, UNKNOWN),
                                "score": np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(float)})

    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
