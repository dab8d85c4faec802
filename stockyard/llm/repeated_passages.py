"""Remove long passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the
same document or another. This needs the rank of the string at every position among all
strings of that length, as prefix doubling gives it: positions are ranked by a short prefix,
those with a unique rank drop out, and the rest are ranked again by a longer prefix.

Ranks are 64-bit fingerprints, so ranking a round means sorting them in Spark and keeping
those that meet an equal one. Most positions never enter a sort of their own:

1. Every string belongs to the first anchor in it, a place chosen by the 16 bytes that follow
   (one in 64 on average, or one in 8 where there is none near its start). Equal strings have
   the same anchor at the same distance. So strings whose first 256 bytes from the anchor on
   (64 if it lies further in) are unique drop out, all that belong to the anchor at once.
2. For the anchors left, the whole stretch that its strings cover is ranked. If it occurs
   twice, so does each of them.
3. Where stretches share the bytes at their anchor but not the rest, one stretch of each kind
   has all its strings ranked at full length.

A string without any anchor, as in a run of one letter, counts as its own.
Texts are taken whole, as UTF-8; a null text is empty. Rows that repeat a doc_id count as
documents of their own. Texts shorter than ``length`` stay as they are.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.shingles import mix
from stockyard.llm.tables import materialise, shuffle_partitions

SLICE = 1 << 20                     # strings handled at once in a very long text
GRAM = 16
_BASE = np.uint64(0xA0761D6478BD642F)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(77).integers(0, 1 << 64, 256, np.uint64)


class Fingerprints:
    """Fingerprints of any stretch of a byte array, from one running sum."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = Fingerprints
        if len(cls._up) <= len(data):
            size = 2 * len(data) + 1
            cls._up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
            cls._down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, _INVERSE)]))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * cls._up[:len(data)], out=self.sums[1:])

    def at(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        raw = (self.sums[begin + length] - self.sums[begin]) * Fingerprints._down[begin]
        return mix(raw + np.asarray(length, np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)

    def grams(self, count: int) -> np.ndarray:
        """Fingerprints of the GRAM bytes at each of the first ``count`` positions."""
        return mix((self.sums[GRAM:GRAM + count] - self.sums[:count]) * Fingerprints._down[:count])


def slices(text: bytes, length: int) -> Iterator[tuple[int, Fingerprints, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Walk through a text: offset, fingerprints, and the stretches of starts that share an anchor.

    A stretch is given by its anchor, the number of bytes from there that all its strings
    hold, and its first and last start. All places are relative to the offset.
    """
    data = np.frombuffer(text, np.uint8)
    near, far = length * 16 // 25, length * 4 // 25
    for offset in range(0, len(data) - length + 1, SLICE):
        part = data[offset:offset + SLICE + length - 1]
        starts = np.arange(len(part) - length + 1)
        prints = Fingerprints(part)
        grams = prints.grams(len(starts) + length - far)
        anchor, held = starts, np.zeros(len(starts), np.int64)
        for bits in (6, 3):
            places = np.where(grams >> np.uint64(64 - bits) == 0, np.arange(len(grams)), 1 << 40)
            found = np.minimum.accumulate(places[::-1])[::-1][:len(starts)]
            common = np.where(found - starts <= length - near, near, np.where(found - starts <= length - far, far, 0))
            anchor, held = np.where(held == 0, np.where(common > 0, found, starts), anchor), np.where(held == 0, common, held)
            if held.all():
                break
        held = np.where(held == 0, length, held)
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (held[1:] != held[:-1])])
        first = np.flatnonzero(new)
        yield offset, prints, anchor[first], held[first], first, np.concatenate([first[1:], [len(starts)]]) - 1


def spread_equals(ranks: pd.DataFrame) -> pd.DataFrame:
    """Prepare (rank, doc, place) rows for ``meeting_equals``.

    Rows that meet an equal rank here already are marked by a complemented place. All but
    one of them get a rank of their own, so that a very common one does not fill one task.
    """
    known, repeat = ranks["rank"].duplicated(keep=False).to_numpy(), ranks["rank"].duplicated().to_numpy()
    own = mix(ranks["doc"].to_numpy().view(np.uint64) + mix(ranks["place"].to_numpy().view(np.uint64))).view(np.int64)
    return ranks.assign(rank=np.where(repeat, own, ranks["rank"]), place=np.where(known, ~ranks["place"], ranks["place"]))


def meeting_equals(ranks: DataFrame) -> DataFrame:
    """The doc and place of all rows of ``ranks`` (rank, doc, place) whose rank another row has too.

    Rows are sorted by rank over the cluster and compared with their neighbours as they
    stream by, so a very common rank takes no memory.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, equal = None, False   # the last row so far, and whether the one before it had its rank

        def chosen(rows: pd.DataFrame, met: np.ndarray) -> pd.DataFrame:
            place = rows["place"].to_numpy()
            return pd.DataFrame({"doc": rows["doc"], "place": np.where(place < 0, ~place, place)})[met | (place < 0)]

        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch])
            rank = rows["rank"].to_numpy()
            same = rank[1:] == rank[:-1]
            before = np.concatenate([[equal], same])
            yield chosen(rows[:-1], before[:-1] | same)
            held, equal = rows[-1:], bool(before[-1])
        if held is not None:
            yield chosen(held, np.array([equal]))

    return ranks.repartition(shuffle_partitions(ranks), "rank").sortWithinPartitions("rank").mapInPandas(keep, "doc long, place long")


def _frame(rows: list[dict[str, np.ndarray | int]], columns: list[str]) -> pd.DataFrame:
    """One frame from several sets of arrays; single values are repeated."""
    sizes = [max(np.size(v) for v in r.values()) if all(np.size(v) for v in r.values()) else 0 for r in rows]
    return pd.DataFrame({c: np.concatenate([np.broadcast_to(r[c], n) for r, n in zip(rows, sizes)]).astype(np.int64) if rows else np.zeros(0, np.int64) for c in columns})


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """Find what to remove from ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 and ``kept``, the remaining bytes if any were removed, else null.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc"), text.alias("text"))

    def first_round(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t in zip(batch["doc"].tolist(), batch["text"]):
                for offset, prints, anchor, held, first, _ in slices(t.encode("utf-8", "surrogatepass"), length):
                    rows.append({"rank": prints.at(anchor, held), "doc": doc, "place": first + offset})
            yield spread_equals(_frame(rows, ["rank", "doc", "place"]))

    # ``place`` is the first start of a stretch.
    ranks = base.where(F.octet_length("text") >= length).select("doc", "text").mapInPandas(first_round, "rank long, doc long, place long")
    left = materialise(meeting_equals(ranks), "repeated-anchors")
    by_doc = left.groupBy("doc").agg(F.collect_set("place").alias("places"))
    texts = materialise(base.select("doc", "text").join(by_doc, "doc"), "repeated-texts")

    def second_round(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t, places in zip(batch["doc"].tolist(), batch["text"], batch["places"]):
                places = np.asarray(places, np.int64)
                for offset, prints, anchor, held, first, last in slices(t.encode("utf-8", "surrogatepass"), length):
                    own = np.isin(first + offset, places)
                    a, b, c = anchor[own], first[own], last[own]
                    rows.append({"core": prints.at(a, held[own]), "stretch": prints.at(b, c - b + length) ^ (a - b), "doc": doc, "first": b + offset, "last": c + offset})
            yield _frame(rows, ["core", "stretch", "doc", "first", "last"])

    stretches = materialise(texts.mapInPandas(second_round, "core long, stretch long, doc long, first long, last long"), "stretches")
    kinds = materialise(stretches.groupBy("core", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("one")), "stretch-kinds")
    whole = stretches.join(kinds.where("n > 1").select("core", "stretch"), ["core", "stretch"]).select("doc", "first", "last")
    # Unique stretches may still share strings with others at the same kind of anchor.
    mixed = materialise(kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("core"), "mixed-anchors")
    asked = kinds.join(mixed, "core").groupBy("one.doc").agg(F.collect_set("one.first").alias("asked"))

    def last_round(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t, places in zip(batch["doc"].tolist(), batch["text"], batch["asked"]):
                for offset, prints, _, _, first, last in slices(t.encode("utf-8", "surrogatepass"), length):
                    own = np.isin(first + offset, np.asarray(places, np.int64))
                    sizes = (last - first + 1)[own]
                    at = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    rows.append({"rank": prints.at(at, length), "doc": doc, "place": at + offset})
            yield spread_equals(_frame(rows, ["rank", "doc", "place"]))

    # Repeated rows have equal texts, which are never unique; one of them asks.
    asking = texts.select("doc", "text").join(materialise(asked, "asked"), "doc").dropDuplicates(["doc"])
    single = meeting_equals(asking.mapInPandas(last_round, "rank long, doc long, place long")).select("doc", F.col("place").alias("first"), F.col("place").alias("last"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, t, first, last in zip(batch["doc"], batch["text"], batch["first"], batch["last"]):
                data = np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, np.asarray(first, np.int64), 1)
                np.subtract.at(depth, np.asarray(last, np.int64) + length, 1)
                gone = np.cumsum(depth[:-1]) > 0
                kept = data[~gone].tobytes()
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                rows.append((doc, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc", "n_removed", "n_spans", "sha", "kept"])

    spans = whole.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("s")).select("doc", "s.first", "s.last")
    changed = materialise(texts.select("doc", "text").join(materialise(spans, "repeated-spans"), "doc").dropDuplicates(["doc"]).mapInPandas(
        cut, "doc long, n_removed long, n_spans long, sha string, kept binary"), "changed")
    whole_texts = base.select("doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("all"))
    return whole_texts.join(changed, "doc", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "all").alias("kept_sha256"), "kept")
