"""Bring equal hashes of a whole corpus together without a row for each.

Comparing every word position of a corpus by joins takes a row per word. Here each task packs
the hashes of the texts it has read into one packet per bucket of hash values, so that the
shuffle moves a few bytes per word and the receiving task compares plain arrays. A packet is
a row with the ``hashes`` in the order of their owners, and the owners' ``keys`` and ``counts``.

Before it is packed, a hash that occurs often among the texts of a task is reduced to one
occurrence. What that already tells about the others travels as finished answers. So a very
common hash adds at most one entry per packet to its bucket. Answers travel in packets too,
dealt by owner, and are merged into one row for each.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stockyard.llm.shingles import mix

PACKET = "bucket int, answer boolean, hashes binary, keys binary, counts binary"
ANSWER = "key long, n long, found binary"     # an owner, how many of its hashes were hits, and which
TEXTS = 4096                                  # texts whose hashes are packed together
NOBODY = -(1 << 63)                           # key of hashes that need no answer


def pieces(batches: Iterator[pd.DataFrame], texts: int = TEXTS) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), texts):
            yield batch[i:i + texts]


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``values``, where each distinct one begins in it, and how often each occurs."""
    by = np.argsort(values, kind="stable")
    ordered = values[by]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(values)])
    return by, first, np.diff(np.append(first, len(values)))


def _pack(bucket: np.ndarray, keys: np.ndarray, hashes: np.ndarray | None, buckets: int, answer: bool) -> pd.DataFrame:
    by = np.lexsort((keys, bucket))
    bucket, keys = bucket[by], keys[by]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (bucket[1:] != bucket[:-1])])[:len(by)])
    counts = np.diff(np.append(first, len(by))).astype("<u4")
    cuts, ends = np.searchsorted(bucket, np.arange(buckets + 1)), np.searchsorted(bucket[first], np.arange(buckets + 1))
    hashes, owners = None if hashes is None else hashes[by], keys[first].astype("<i8")
    rows = [(b, answer, b"" if hashes is None else hashes[cuts[b]:cuts[b + 1]].tobytes(), owners[ends[b]:ends[b + 1]].tobytes(), counts[ends[b]:ends[b + 1]].tobytes())
            for b in np.flatnonzero(np.diff(cuts))]
    return pd.DataFrame(rows, columns=["bucket", "answer", "hashes", "keys", "counts"])


def questions(bucket: np.ndarray, hashes: np.ndarray, keys: np.ndarray, buckets: int) -> pd.DataFrame:
    """Packets of ``hashes``, each with the key of its owner or NOBODY."""
    return _pack(bucket, keys, hashes, buckets, False)


def answers(keys: np.ndarray, found: np.ndarray | None, buckets: int) -> pd.DataFrame:
    """Packets that tell owners about hits; without ``found`` only how many there are."""
    return _pack(bucket_of(mix(keys.view(np.uint64)), buckets), keys, found, buckets, True)


def meet(packets: DataFrame, buckets: int, kind: str, judge: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Bring the packets of each bucket together and answer their owners: one row for each that has hits.

    ``judge`` gets a bucket, its hashes (of numpy type ``kind``) and the key of each, and says
    which are hits and what to call them, in 64 bits.
    """
    def buckets_of(batches: Iterator[pd.DataFrame], kind: str, passing: bool) -> Iterator[pd.DataFrame | tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The hashes, keys and counts of each bucket; with ``passing``, packets of answers as they are."""
        held: list[tuple] = []
        joined = lambda: (held[0][0], *(np.frombuffer(b"".join(r[i] for r in held), t) for i, t in ((1, kind), (2, "<i8"), (3, "<u4"))))
        for batch in batches:
            if passing:
                yield batch[batch["answer"]]
                batch = batch[~batch["answer"]]
            for row in batch[["bucket", "hashes", "keys", "counts"]].itertuples(index=False, name=None):
                if held and held[0][0] != row[0]:
                    yield joined()
                    held = []
                held.append(row)
        if held:
            yield joined()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in buckets_of(batches, kind, True):
            if isinstance(part, pd.DataFrame):
                yield part
                continue
            bucket, hashes, keys, counts = part
            keys = np.repeat(keys, counts)
            hit, found = judge(bucket, hashes, keys)
            hit &= keys != NOBODY
            yield answers(keys[hit], None if found is None else found[hit], buckets)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, found, keys, counts in buckets_of(batches, "<i8", False):
            by, first, _ = repeated(keys)
            total = np.add.reduceat(counts[by].astype(np.int64), first)
            parts = b""
            if len(found):
                each = np.argsort(np.repeat(keys, counts), kind="stable")
                parts = [p.tobytes() for p in np.split(found[each], np.cumsum(total)[:-1])]
            yield pd.DataFrame({"key": keys[by][first], "n": total, "found": parts})

    gather = lambda df: df.repartitionById(buckets, "bucket").sortWithinPartitions("bucket")
    return gather(gather(packets).mapInPandas(compare, PACKET)).mapInPandas(merge, ANSWER)
