"""Ask, once and for all documents together, who else holds a piece of text.

Documents are dealt into shards of bounded size.  Every shard sorts its pieces, settles the ones that repeat
within it, and sends each distinct piece once, packed with many others, to the bucket its key falls in.
The bucket compares the shards and sends back a short answer for every piece.  A piece that half of all documents
hold thus reaches its bucket at most once per shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Stands for a missing doc_id: such rows come after all others.
NO_ID = (1 << 63) - 1
#: The bucket of a shard's note to itself.
OWN = -1


def pack(values: np.ndarray) -> bytes:
    """Sorted or small numbers as differences, byte plane by byte plane, so that the shuffle's compression removes the zeros."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def bucket_bounds(sorted_keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among sorted 64-bit keys, and their number."""
    edges = np.array([(k << 64) // n_buckets for k in range(1, n_buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(sorted_keys, edges), [len(sorted_keys)]))


def consult(docs: DataFrame, rounds: list[tuple[Callable, Callable]], finish: Callable, schema: str) -> DataFrame:
    """Run the exchange over the columns doc_id (an integer) and text of ``docs``, in one or more rounds.

    A round is ``(ask, answer)``.  ``ask(ids, texts, replies, n_buckets)`` gets a shard's rows in order of id and the
    replies to its last questions by bucket; it yields (bucket, payload), or (OWN, payload) for a note that comes
    back as it is.  ``answer(payloads)`` returns one reply for each of a bucket's payloads.  At last ``finish`` gets the
    same as ``ask`` and returns a pandas frame of ``schema``, which starts with doc_id bigint.
    """
    body = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col("text").alias("text"))
    total = body.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards, n_buckets = total // SHARD_BYTES + 1, total // BUCKET_BYTES + 1
    shards = body.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)))

    def opened(frame: pd.DataFrame, replies: pd.DataFrame | None) -> tuple:
        frame = frame.sort_values("doc_id", kind="stable")
        known = {} if replies is None else dict(zip(replies["bucket"].clip(lower=OWN), replies["reply"]))
        return frame["doc_id"].to_numpy(), list(frame["text"]), known, n_buckets

    def asking(ask: Callable) -> Callable:
        def asked(frame: pd.DataFrame, replies: pd.DataFrame | None = None) -> pd.DataFrame:
            shard = int(frame["shard"].iloc[0])
            rows = list(ask(*opened(frame, replies)))
            # A note has a bucket to itself, so that no task gets the notes of all shards.
            return pd.DataFrame({"bucket": [OWN - shard if r[0] == OWN else r[0] for r in rows], "shard": shard, "payload": [r[1] for r in rows]})
        return asked

    def answering(answer: Callable) -> Callable:
        def answered(frame: pd.DataFrame) -> pd.DataFrame:
            payloads = list(frame["payload"])
            return pd.DataFrame({"shard": frame["shard"], "bucket": frame["bucket"],
                                 "reply": payloads if frame["bucket"].iloc[0] < 0 else answer(payloads)})
        return answered

    replies = None
    for ask, answer in rounds:
        dealt = shards.groupBy("shard")
        dealt = dealt if replies is None else dealt.cogroup(replies.groupBy("shard"))
        requests = dealt.applyInPandas(_named(asking(ask), replies is None), "bucket bigint, shard bigint, payload binary")
        replies = requests.groupBy("bucket").applyInPandas(answering(answer), "shard bigint, bucket bigint, reply binary")
    done = shards.groupBy("shard").cogroup(replies.groupBy("shard")).applyInPandas(
        lambda frame, found: finish(*opened(frame, found)), schema)
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _named(asked: Callable, alone: bool) -> Callable:
    """Spark tells by the number of parameters what a function wants."""
    return (lambda frame: asked(frame)) if alone else (lambda frame, replies: asked(frame, replies))
