"""Language identification with one Bloom filter for all languages at once.

The filter is an array of slots, each a bitmask of languages. A character n-gram sets its
language's bit in a few slots; looking it up ANDs these slots and so returns every language
that contains it. A text's n-grams are counted per language, the hits that the filter's
fill lets through by chance are taken off, and the language with most of the rest wins.

The filter's size depends on the number of languages only, whatever the corpus. It is trained on a bounded number of
labelled documents per language, and on all languages that have any. An n-gram belongs to a language if it is not rare there
and at least a quarter as frequent as in the language that uses it most, so stray foreign
words do not smear the filter.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4            # characters per n-gram; words are padded with one blank on each side
SLOTS = 1 << 20
HASHES = 3
SLICE = 1 << 20     # characters handled at once
WORD_BITS = 64      # languages per mask; more languages take more masks per slot
GRAMS_PER_REPEAT = 20_000   # n-grams a language must have for each time that one has to occur
NOT_LETTERS = re.compile(r"[\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def grams(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a whole text, slice by slice.

    Letters are lower-cased and everything else becomes one blank. N-grams do not span words.
    """
    clean = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    if len(clean) < 3:
        return
    for begin in range(0, len(clean), SLICE):
        codes = np.frombuffer(clean[begin:begin + SLICE + GRAM - 1].encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        n = len(codes) - GRAM + 1
        if n <= 0:  # a single short word, or the end of the last slice
            if begin == 0:
                codes, n = np.concatenate([codes, np.full(GRAM - len(codes), 32, np.uint64)]), 1
            else:
                return
        h, inner = np.zeros(n, np.uint64), np.zeros(n, bool)
        for i in range(GRAM):
            h = (h ^ codes[i:i + n]) * _MIX
            h ^= h >> np.uint64(29)
            if 0 < i < GRAM - 1:
                inner |= codes[i:i + n] == 32
        # A blank inside means two words, but words of one or two letters have no other n-grams.
        yield h[~inner] if not inner.all() else h


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    """The filter slots of each n-gram, one array per hash function."""
    step = (hashes >> np.uint64(40)) | np.uint64(1)
    return [((hashes + np.uint64(i) * step) % np.uint64(SLOTS)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """``slots``: bitmasks of ``languages``, one row of slots for every 64 of them."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self) -> None:
        self.false_rate = (self._per_language(self.slots) / SLOTS) ** HASHES

    def _per_language(self, masks: np.ndarray) -> np.ndarray:
        """How many masks have each language's bit."""
        return np.array([np.count_nonzero(masks[i // WORD_BITS] & np.uint64(1 << i % WORD_BITS)) for i in range(len(self.languages))], float)

    def scores(self, text: str) -> tuple[np.ndarray, int]:
        """Corrected number of n-grams per language, and the number of n-grams."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashes in grams(text):
            hits += self._per_language(np.bitwise_and.reduce([self.slots[:, s] for s in slots_of(hashes)]))
            total += len(hashes)
        return np.maximum(hits - self.false_rate * total, 0) / (1 - np.minimum(self.false_rate, 0.99)), total

    def predict(self, text: str | None) -> tuple[str, float, float, int]:
        """Language (``und`` without any letter), its share of all evidence, the share of known n-grams, and their number.

        Ties go to the language that comes first by name.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0, 0.0, 0
        found, total = self.scores(text)
        best = int(found.argmax())
        share = found[best] / found.sum() if found.any() else 0.0
        return self.languages[best], float(share), float(min(1.0, found[best] / max(total, 1))), total


def train(labelled: DataFrame, per_language: int = 2000, least: int = 5) -> LanguageFilter:
    """Build the filter from ``labelled`` (doc_id, text, lang).

    About ``per_language`` documents of each language are used, chosen by a hash of their id.
    Only n-grams that occur ``least`` times in a language are learnt for it, or fewer times
    if it has little text. Rows without text or language are ignored.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((0, SLOTS), np.uint64))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen: Counter = Counter()
                for text in texts:
                    for hashes in grams(text):
                        seen.update(dict(zip(*(x.tolist() for x in np.unique(hashes.view(np.int64), return_counts=True)))))
                yield pd.DataFrame({"lang": lang, "gram": np.fromiter(seen, np.int64, len(seen)), "n": np.fromiter(seen.values(), np.int64, len(seen))})

    counts = sample.repartition("doc_id").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    top = rates.groupBy("gram").agg(F.max("rate").alias("top"))
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    # Bits of the n-grams of a bounded sample, merged per slot: at most SLOTS rows for every 64 languages reach the driver.
    typical = rates.where(F.col("n") >= F.least(F.lit(least), F.col("total") / GRAMS_PER_REPEAT)).join(top, "gram").where("rate >= top / 4").select("gram", F.expr("1L").alias("one"), number[F.col("lang")].alias("bit"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            where = slots_of(batch["gram"].to_numpy(np.int64).view(np.uint64))
            word, bit = np.divmod(batch["bit"].to_numpy(np.int64), WORD_BITS)
            yield pd.DataFrame({"word": np.tile(word, HASHES), "slot": np.concatenate(where), "mask": np.tile(np.int64(1) << bit, HASHES)})

    merged = typical.mapInPandas(place, "word long, slot long, mask long").groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    slots = np.zeros((-(-len(languages) // WORD_BITS), SLOTS), np.uint64)
    slots[merged["word"].to_numpy(np.int64), merged["slot"].to_numpy(np.int64)] = merged["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, slots)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add lang_pred, score, known and grams to ``docs`` (doc_id, text); other columns are dropped.

    One row per input row. ``score`` is the winner's share of the evidence, ``known`` the
    share of the text's n-grams (``grams`` in all) that its language contains.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots))  # 8 MB for every 64 languages

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = LanguageFilter(*shared.value)
        for batch in batches:
            found = [ready.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {k: [x[i] for x in found] for i, k in enumerate(("lang_pred", "score", "known", "grams"))})

    # Ids travel as text, as pandas would turn them into fractions where one is missing.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        predict, "doc_id string, lang_pred string, score double, known double, grams long").withColumn("doc_id", F.col("doc_id").cast("long"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def drop_unidentified(docs: DataFrame, model: LanguageFilter, least_known: float = 0.05, enough: int = 50) -> DataFrame:
    """The rows of ``docs`` in a known language, with all their columns, whatever these are called.

    Dropped are texts without a letter, and those with ``enough`` n-grams of which less than
    ``least_known`` occur in the language they resemble most. Short texts get the benefit of
    the doubt. A model without languages cannot judge, so all rows stay.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots))

    # Each row is judged by its own text, so ids may be missing or repeated.
    @F.pandas_udf("boolean")
    def stays(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = LanguageFilter(*shared.value)
        for texts in batches:
            found = [ready.predict(text) for text in texts]
            yield pd.Series([lang != "und" and (known >= least_known or n < enough) for lang, _, known, n in found], dtype=bool)

    return docs.where(stays("text"))
