"""Remove passages that an earlier document holds already, found from fixed blocks of words.

A passage goes if ``window`` consecutive words of it also stand in a document with a smaller
doc_id. The corpus is cut into non-overlapping blocks of half a window, and these blocks are
indexed. Any whole window of a document contains one of its blocks, so another document that
holds the same window meets that block when every run of half a window of its words is looked
up. A hit is then extended: all windows around it are compared in full, and those that an
earlier document has too make up the maximal repeats.

Words are runs of anything but white space, compared unchanged by 64-bit hashes; texts are
taken whole. A null text has no words. A row without a doc_id comes after all others. Rows
with the same doc_id, or without one, take nothing from each other, and neither do two
passages of one document.
"""
from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.packets import NOBODY, PACKET, answers, bucket_of, meet, pieces, questions, repeated
from stockyard.llm.shingles import mix, sequences, word_hashes
from stockyard.llm.tables import materialise, shuffle_partitions

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def half_windows(texts: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the half window that starts at each word, its text and its word number, for texts of at least a window."""
    half = (window + 1) // 2
    hashes = word_hashes(texts)
    lengths = np.array([len(h) for h in hashes])
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = sequences(np.concatenate(hashes), half)
    whole = np.flatnonzero((place + half <= lengths[owner]) & (lengths[owner] >= window))
    return found[whole], owner[whole], place[whole]


def whole_windows(halves: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where among the half windows a whole one starts, and its hash."""
    second = window - (window + 1) // 2
    starts = np.flatnonzero(owner[second:] == owner[:len(owner) - second]) if len(owner) > second else np.zeros(0, np.int64)
    return starts, mix(halves[starts] * np.uint64(0x9E3779B97F4A7C15) + halves[starts + second])


def _met(own: np.ndarray, owner: np.ndarray, found: pd.Series) -> np.ndarray:
    """Which of the hashes ``own`` are among those found for their text."""
    ends, hit = np.searchsorted(owner, np.arange(len(found) + 1)), np.zeros(len(own), bool)
    for i, hashes in enumerate(found):
        hit[ends[i]:ends[i + 1]] = np.isin(own[ends[i]:ends[i + 1]], np.frombuffer(hashes, "<i8"))
    return hit


def remove_known_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find what to remove from ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_words, n_removed, ``kept_sha256`` of the kept words
    joined by one blank, and ``kept``, these words if any were removed, else null.
    """
    buckets, half = shuffle_partitions(docs), (window + 1) // 2
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("key"),
                       F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    # 31 bits of a hash and its bucket find candidates; only whole windows are compared in full.
    short = lambda hashes: (bucket_of(hashes, buckets) << 32) | (hashes.astype(np.uint32) >> np.uint32(1))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(batches):
            halves, owner, place = half_windows(part["text"].tolist(), window)
            keys = part["key"].to_numpy(np.int64)
            by, first, counts = repeated(halves)
            indexed = np.maximum.reduceat((place % half == 0)[by], first) if len(by) else np.zeros(0, bool)
            # What repeats among these texts is a hit for all of them; others only have to learn of it.
            here = by[np.repeat(counts > 1, counts)]
            hashes = halves[by[first]]
            yield questions(bucket_of(hashes, buckets), (hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | indexed.astype(np.uint32),
                            np.where(counts > 1, NOBODY, keys[owner[by[first]]]), buckets)
            yield answers(keys[owner[here]], short(halves[here]), buckets)

    def in_index(bucket: int, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by, first, counts = repeated(hashes >> np.uint32(1))
        hit = np.zeros(len(hashes), bool)
        hit[by] = np.repeat((counts > 1) & (np.maximum.reduceat(hashes[by] & np.uint32(1), first) == 1), counts)
        return hit, (bucket << 32) | (hashes >> np.uint32(1)).astype(np.int64)

    long_enough = base.where(F.length("text") >= 2 * window - 1).select("key", "text")
    hits = materialise(meet(long_enough.mapInPandas(look_up, PACKET), buckets, "<u4", in_index), "block-hits")
    near = materialise(base.drop("doc_id").join(hits.select("key", "found"), "key"), "texts-with-hits")

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(batches):
            halves, owner, _ = half_windows(part["text"].tolist(), window)
            marks = np.append(0, np.cumsum(_met(short(halves), owner, part["found"])))
            starts, hashes = whole_windows(halves, owner, window)
            hit = marks[starts + window - half + 1] > marks[starts]    # one of the half windows in it
            hashes, owner, keys = hashes[hit], owner[starts[hit]], part["key"].to_numpy(np.int64)
            by, first, counts = repeated(hashes)
            order = np.lexsort((keys[owner], hashes))                  # the earliest text of each hash first
            later = np.ones(len(order), bool)
            later[first] = False
            known = order[later & (keys[owner[order]] > np.repeat(keys[owner[order[first]]], counts))]
            asks = order[first]
            yield questions(bucket_of(hashes[asks], buckets), hashes[asks], keys[owner[asks]], buckets)
            yield answers(keys[owner[known]], hashes[known].view(np.int64), buckets)

    def earlier(bucket: int, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by, first, counts = repeated(hashes)
        hit = np.zeros(len(hashes), bool)
        hit[by] = keys[by] > np.repeat(np.minimum.reduceat(keys[by], first), counts)
        return hit, hashes.view(np.int64)

    repeats = materialise(meet(near.select("key", "text", "found").mapInPandas(extend, PACKET), buckets, "<u8", earlier), "repeated-windows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(batches):
            halves, owner, place = half_windows(part["text"].tolist(), window)
            starts, hashes = whole_windows(halves, owner, window)
            gone = starts[_met(hashes.view(np.int64), owner[starts], part["found"])]
            ends, rows = np.searchsorted(owner[gone], np.arange(len(part) + 1)), []
            for i, t in enumerate(part["text"]):
                words = _WORD.findall(t)
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, place[gone[ends[i]:ends[i + 1]]], 1)
                np.subtract.at(depth, place[gone[ends[i]:ends[i + 1]]] + window, 1)
                drop = np.cumsum(depth[:-1]) > 0
                kept = " ".join(w for w, d in zip(words, drop.tolist()) if not d)
                rows.append((int(drop.sum()), hashlib.sha256(kept.encode("utf-8", "surrogatepass")).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["n_removed", "sha", "kept"]).assign(row=part["row"].to_numpy())

    changed = materialise(near.drop("found").join(repeats.select("key", "found"), "key").select("row", "text", "found").mapInPandas(
        cut, "row long, n_removed long, sha string, kept string").where("n_removed > 0").dropDuplicates(["row"]), "cut-texts")
    plain = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    whole = base.select("doc_id", "row", plain.alias("text")).select(
        "doc_id", "row", F.sha2("text", 256).alias("all"),
        F.when(F.col("text") == "", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1).cast("long").alias("n_words"))
    return whole.join(changed, "row", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                                                     F.coalesce("sha", "all").alias("kept_sha256"), "kept")
