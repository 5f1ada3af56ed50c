"""Pack tokenised documents into as few training sequences of a fixed length as possible, cutting only documents that exceed one.

Texts are tokenised where they lie; from then on only the lengths of their pieces travel.  Pieces are dealt into groups of bounded
size, and each group is packed by bin completion: the largest piece left opens a sequence, and a branch-and-bound search
goes through the ways to fill it up that no other way dominates, fullest first.  A branch ends when its waste can no longer
beat the best packing known, which at the start is best fit.  Sequences that stay open go on to the next round, where they
meet those of other groups, so in the end the corpus has about one open sequence instead of one per group.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.tokens import chunks, encode
from marketstar.session import materialize

SEQUENCE_TOKENS = 2048
#: Pieces that one group holds about.
GROUP_PIECES = 4096
#: Ways to fill one sequence that the search compares, and steps it may take to list them.
FILLINGS, FILLING_STEPS = 6, 300
#: Sequences that the search may open in a group, as a multiple of those in the packing it starts from.
EFFORT = 3
#: Share of a group's sequences that go on to the next round at most.
PASSED_ON = 1 / 16
#: Words whose ids a process keeps, about 200 bytes each.
_KNOWN_WORDS = 3 << 19


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class TokenIds:
    """Token ids of whole texts, for tokenizers that never join what white space parts.

    Every distinct word is tokenised once; its ids are looked up from then on.
    """

    def __init__(self, path: str):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        ids = [e.ids for e in found]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])

    def of(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for lo, hi in chunks(texts):
            if max(len(self.numbers), len(self.ids) // 8) > _KNOWN_WORDS:
                self._forget()
            known = len(self.numbers)
            split = [t.split() for t in texts[lo:hi]]
            at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
            if len(self.numbers) > known:
                self._learn(list(islice(self.numbers, known, None)))
            first, count = self.starts[at], self.starts[at + 1] - self.starts[at]
            before = np.concatenate(([0], np.cumsum(count)))
            ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
            yield from np.split(ids, before[np.cumsum([len(words) for words in split[:-1]], dtype=np.int64)])


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, loaded once per process."""
    return TokenIds(path)


def cut(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text and ``end_id``, in pieces of at most ``size``: doc_id, piece, start, length, ids.

    Pieces count from 0, and all but the last of a document are full.  A null or empty text is its end token alone.
    ``ids`` are unsigned 32-bit numbers, lowest byte first.  ``tokenizer`` is a file that every executor has; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there.
    """
    slim = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = token_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(known.of(encode(batch["text"]))):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    rows.append(row)
                    pieces.append((start // size, start, len(part), part.tobytes()))
            out = pd.DataFrame(pieces, columns=["piece", "start", "length", "ids"])
            out.insert(0, "doc_id", batch["doc_id"].iloc[rows].reset_index(drop=True))
            yield out

    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Each length, largest first, into the fullest sequence that still has room for it."""
    rooms: list[tuple[int, int]] = []
    filled: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        k = bisect_left(rooms, (length, -1))
        room, number = rooms.pop(k) if k < len(rooms) else (size, len(filled))
        if number == len(filled):
            filled.append([])
        filled[number].append(length)
        insort(rooms, (room - length, number))
    return filled


class Pieces:
    """The lengths not yet placed: how many of each, and the distinct ones in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.counts = Counter(lengths)
        self.distinct = sorted(self.counts)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.distinct[bisect_left(self.distinct, length)]

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.distinct, length)
        self.counts[length] += 1

    def fillings(self, room: int) -> list[tuple[int, tuple[int, ...]]]:
        """Ways to fill ``room`` as (waste, lengths), fullest first.

        Large pieces come first, as small ones are easier to place later.  A way that leaves room for one more piece is dominated
        by the way with that piece, and all others by one without waste, which ends the list.
        """
        distinct, counts, found = self.distinct, self.counts, []
        stack = [(room, len(distinct), ())]
        for _ in range(FILLING_STEPS):
            if not stack:
                break
            left, below, chosen = stack.pop()
            k = min(below, bisect_right(distinct, left)) - 1
            while k >= 0 and counts[distinct[k]] == chosen.count(distinct[k]):
                k -= 1
            if k >= 0:
                stack.append((left, k, chosen))
                stack.append((left - distinct[k], k + 1, (*chosen, distinct[k])))
            elif next((x for x in distinct if x > left or counts[x] > chosen.count(x)), left + 1) > left:
                found.append((left, chosen))
                if not left or len(found) == FILLINGS:
                    break
        return sorted(found, key=lambda way: way[0])


def complete(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Pack ``lengths`` into sequences of ``size``, as few as the search finds; each piece is placed once."""
    best = best_fit(lengths, size)
    total = sum(lengths)
    fewest = -(-total // size)
    left = Pieces(lengths)
    # One open choice per sequence: its largest piece, the fillings still to try, the one taken, and the waste before it.
    opened: list[tuple[int, Iterator, tuple, int]] = []
    waste, effort = 0, EFFORT * len(best)
    while len(best) > fewest and effort:
        if left.distinct:
            effort -= 1
            largest = left.distinct[-1]
            left.take(largest)
            opened.append((largest, iter(left.fillings(size - largest)), (), waste))
        else:
            best = [[largest, *chosen] for largest, _, chosen, _ in opened]
        # Take the next filling that can still beat the best packing, of this sequence or else of an earlier one.
        while opened:
            largest, ways, chosen, before = opened.pop()
            for length in chosen:
                left.put_back(length)
            lost, chosen = next(ways, (size * len(best), ()))
            if total + before + lost <= size * (len(best) - 1):
                for length in chosen:
                    left.take(length)
                opened.append((largest, ways, chosen, before))
                waste = before + lost
                break
            left.put_back(largest)
        else:
            break
    return best


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every row of ``pieces`` in a sequence by its ``length`` (1 to ``size``): adds sequence_id and offset.

    A sequence's pieces follow each other without gaps from 0.  Columns of those two names are replaced.  Repeated rows are placed each.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = materialize(pieces.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("piece")), "pieces")
    left, placed, last, number = stored.select("row", F.col("piece.length").alias("length")), [], False, 0
    while not last:
        groups = left.count() // GROUP_PIECES + 1
        last = groups == 1
        done = materialize(left.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group")
                           .applyInPandas(_packer(size, number, last), "row bigint, length bigint, sequence_id bigint, offset bigint"), "packed")
        placed.append(done.filter("sequence_id is not null").drop("length"))
        left, number = done.filter("sequence_id is null").select("row", "length"), number + 1
    return stored.join(reduce(DataFrame.union, placed), "row").select("piece.*", "sequence_id", "offset")


def _packer(size: int, number: int, last: bool):
    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        rows: dict[int, list[int]] = {}
        for row, length in sorted(zip(frame["row"].tolist(), frame["length"].tolist())):
            rows.setdefault(length, []).append(row)
        sequences = sorted(complete(frame["length"].tolist(), size), key=sum)
        n_open = 0 if last else sum(sum(s) < size for s in sequences[:max(1, int(len(sequences) * PASSED_ON))])
        first = (number << 56) + (int(frame["group"].iloc[0]) << 16)
        out = []
        for k, lengths in enumerate(sequences):
            offset = 0
            for length in lengths:
                out.append((rows[length].pop(), length, *((None, None) if k < n_open else (first + k, offset))))
                offset += length
        # Through floats, which pandas takes for numbers with gaps, large ids would lose digits.
        return pd.DataFrame({name: pd.array(values, "Int64") for name, values in zip(("row", "length", "sequence_id", "offset"), zip(*out))})
    return packed
