"""Packing: the tokenizer's own ids, an exact round trip, and the fewest sequences of small cases."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from marketstar.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_tokenizer():
    rng = random.Random(2)
    letters = "ab'srEéÉİΣςJ̌  \t\n\x0b\x85\x1c 　가<|>12中"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) + rng.choice(["", "<|endoftext|>x", "don't 're <|ENDOFTEXT|>"]) for _ in range(4000)]
    direct = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, packing.TokenIds(TOKENIZER).of([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == direct.encode(text, add_special_tokens=False).ids


def fewest(lengths, size):
    """Number of sequences when every way to place the lengths is tried."""
    best = len(lengths)
    for places in product(range(len(lengths)), repeat=len(lengths)):
        fill = defaultdict(int)
        for place, length in zip(places, lengths):
            fill[place] += length
        if max(fill.values(), default=0) <= size:
            best = min(best, len(fill))
    return best


def test_small_cases_get_the_fewest_sequences():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.choice([rng.randint(1, 60), rng.randint(25, 45)]) for _ in range(rng.randint(0, 6))]
        filled = packing.complete(lengths, 100)
        assert sorted(x for s in filled for x in s) == sorted(lengths)
        assert all(sum(s) <= 100 for s in filled)
        assert len(filled) == fewest(lengths, 100)


def test_the_search_beats_best_fit():
    lengths = [44, 40, 36, 35, 25, 20]
    assert len(packing.best_fit(lengths, 100)) == 3 and len(packing.complete(lengths, 100)) == 2


def test_all_tokens_once_and_hardly_any_waste(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 64)
    rng = random.Random(4)
    texts = [None, "", " ", "one", "x" * 50_000] + [" ".join(rng.choices(["all", "good", "words", "é!"], k=int(2 ** rng.uniform(0, 10)))) for _ in range(600)]
    rows = [(k if k % 100 else None, t, "s") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    placed = packing.pack(packing.cut(docs, size=256), size=256).toPandas()
    direct = Tokenizer.from_file(TOKENIZER)
    want = {k: direct.encode(t or "", add_special_tokens=False).ids + [0] for k, t, _ in rows if k is not None}
    pieces = placed.dropna(subset=["doc_id"]).sort_values(["doc_id", "piece"]).groupby("doc_id")
    assert {int(k): np.frombuffer(b"".join(g["ids"]), "<u4").tolist() for k, g in pieces} == want
    for _, piece in pieces:
        assert piece["start"].tolist() == [256 * k for k in range(len(piece))] and (piece["length"].iloc[:-1] == 256).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 256
    assert placed["sequence_id"].nunique() <= -(-placed["length"].sum() // 256) + 1
    assert packing.pack(packing.cut(docs.limit(0))).collect() == []
