"""Runs against a search through all periods."""

import hashlib
import random

from marketstar.llm import periodic_runs


def plain_runs(words, least=12):
    """Every stretch that keeps a period, unless a shorter one explains it."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= 2 * period and not any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


def samples():
    rng = random.Random(5)
    for _ in range(600):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 45))]
        if words and rng.random() < 0.5:
            part = words[:rng.randint(1, len(words))]
            words = words[:rng.randint(0, 20)] + (part * 9)[:rng.randint(1, 60)] + words
        yield words


def test_runs_equal_a_search_through_all_periods():
    texts = list(samples())
    # All in one call: no run may cross from one text into the next.
    for words, (n_words, runs, _) in zip(texts, periodic_runs.text_runs([" ".join(w) for w in texts])):
        assert n_words == len(words)
        assert runs == plain_runs(words)
    for words in texts[:200]:
        assert periodic_runs.find_runs(words, 3) == plain_runs(words, 3)


def test_a_clash_of_hashes_makes_no_run(monkeypatch):
    class Clashing(periodic_runs.Words):
        def __init__(self, data):
            super().__init__(data)
            self.hashes[:] = 7

    monkeypatch.setattr(periodic_runs, "Words", Clashing)
    texts = [" ".join(map(str, range(300))), "a b " * 30]
    assert [runs for _, runs, _ in periodic_runs.text_runs(texts)] == [[], [(0, 60, 2)]]


def test_very_long_repetitions_stay_fast():
    long = " ".join(["word"] * 400_000)
    passage = " ".join(map(str, range(5000)))
    assert [runs for _, runs, _ in periodic_runs.text_runs([long, f"{passage} {passage}"])] == [[(0, 400_000, 1)], [(0, 10_000, 5000)]]


def test_digests(spark):
    texts = [" ".join(w) for w in samples()][:150] + [None, "", " \n\x0b ", "é x " * 20, "x\x00 " * 20]
    rows = [(k if k % 50 else None, t, "r") for k, t in enumerate(texts)]
    got = periodic_runs.digest_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = []
    for number, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(((-n, s, p) for s, n, p in runs), default=None)
        want.append((number, len(runs), *((best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4),
                     hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                     hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert periodic_runs.digest_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
