"""A compact file format for token ids: Simple-8b words in pages of whole documents.

Each 64-bit word holds a 4-bit selector and as many ids as fit its width: 60 ids of one bit,
30 of two, ... one of 60. A larger id becomes an escape word that numbers an entry in the
page's list of escaped values. Ids are packed in blocks of 128, and a page stores where the
words of each block begin, so blocks can be packed and decoded side by side, and a reader
can start at any block.

Pages are rows of a Parquet table, which any store that Spark reaches can hold. They lie in
ascending doc_id order: by ``part``, then ``page``.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.tables import shuffle_partitions
from stockyard.llm.tokens import word_tokenizer

# Ids per word, by selector; an id then has 60 // count bits. Selector 0 marks an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BLOCK = 128
PAGE_IDS = 1 << 18
NO_ID = -(1 << 63)   # written for documents without a doc_id
PAGE_SCHEMA = "part int, page long, n_ids long, doc_ids binary, lengths binary, words binary, offsets binary, escaped binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode unsigned 64-bit ids: words, the first word of each block, and escaped values."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    big = ids >= np.uint64(1 << 60)
    escaped = ids[big]
    place = np.arange(n)
    end = np.minimum((place // BLOCK + 1) * BLOCK, n)
    choice = np.full(n, 14, np.int8)
    for s in range(13, 0, -1):
        # How far the run of ids that fit this width goes on from each position.
        wide = np.where(ids >> np.uint64(60 // COUNTS[s]), place, n)
        run = np.minimum(np.minimum.accumulate(wide[::-1])[::-1], end) - place
        choice[run >= COUNTS[s]] = s
    choice[big] = 0
    # Follow the words of all blocks at once.
    at, starts = np.arange(0, n, BLOCK), []
    stop = np.minimum(at + BLOCK, n)
    while len(at):
        starts.append(at)
        at = at + COUNTS[choice[at]]
        at, stop = at[at < stop], stop[at < stop]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    selector = choice[start]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, 15):
        own = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if len(own) else 0):
            words[own] |= ids[start[own] + k] << np.uint64(k * (60 // COUNTS[s]))
    words[selector == 0] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(start, np.arange(0, n, BLOCK)), escaped


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of any run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    start = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in range(1, 15):
        own, bits = np.flatnonzero(selector == s), 60 // int(COUNTS[s])
        for k in range(COUNTS[s] if len(own) else 0):
            ids[start[own] + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    ids[start[selector == 0]] = escaped[(words[selector == 0] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write_token_pages(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenise ``docs`` (doc_id, text) and write their ids to ``path`` in ascending doc_id order.

    Every document ends with ``end_id``; a null or empty text has only that. Rows that share a
    doc_id are all written, in order of their text; those without one come first. A document never spans pages, so a page
    is about 1 MB or one document. An empty table writes no pages.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part, page = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        waiting: list[tuple[int, bytes]] = []

        def flush() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(x for _, x in waiting), "<u4")
            words, offsets, escaped = pack(ids)
            row = (part, page, len(ids), np.array([i for i, _ in waiting], "<i8").tobytes(), np.array([len(x) // 4 for _, x in waiting], "<i8").tobytes(),
                   words.astype("<u8").tobytes(), offsets.astype("<i8").tobytes(), escaped.astype("<u8").tobytes())
            return pd.DataFrame([row], columns=["part", "page", "n_ids", "doc_ids", "lengths", "words", "offsets", "escaped"])

        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), coder.encode(batch["text"].tolist())):
                waiting.append((doc_id, ids + end))
                held += len(ids) // 4 + 1
                if held >= PAGE_IDS:
                    yield flush()
                    waiting, held, page = [], 0, page + 1
        if waiting:
            yield flush()

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, PAGE_SCHEMA).write.parquet(path)


def read_token_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages at ``path``, each with ``first``: the number of ids in all pages before it."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("base"))
    firsts = pages.select("part", "page", "n_ids").withColumn(
        "inside", F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("page"))), F.lit(0)))
    # One row per written part, a number that the shuffle setting fixes.
    firsts = firsts.join(F.broadcast(parts), "part").select("part", "page", (F.col("base") + F.col("inside")).alias("first"))
    return pages.join(firsts, ["part", "page"])


def documents_of(pages: DataFrame) -> DataFrame:
    """Decode pages into one row per document: doc_id, start (ids before it), n_tokens, ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                ids = unpack(np.frombuffer(p.words, "<u8"), np.frombuffer(p.escaped, "<u8")).astype("<u4").tobytes()
                lengths = np.frombuffer(p.lengths, "<i8")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": np.frombuffer(p.doc_ids, "<i8"), "start": ends - lengths + p.first, "n_tokens": lengths, "ids_crc32": sums})

    small = pages.select("first", "doc_ids", "lengths", "words", "escaped")
    found = small.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
