"""Pack token streams into fixed windows that all show the same mixture of sources.

The documents of each source form a queue. Sources take turns; on each turn a queue is
credited its share of one window and sends documents until the credit is spent. What a long
document overdraws is carried as a deficit, so its source sits out until that is paid back.
The credit a queue has had by turn r is r times its share, so the turn in which a document
goes out follows from the number of tokens before it in its queue. Two distributed running
totals therefore do the work of the round-robin: one along the queues, one along the
resulting stream, which is cut every ``window`` tokens. Deficits thus carry over between
windows and partitions alike, and only the last window has padding.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise, running_total
from stockyard.llm.tokens import word_tokenizer

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   shares: dict[str, float] | None = None, with_ids: bool = False, seed: int = 5) -> DataFrame:
    """Cut ``docs`` (doc_id, text, source) into pieces and place them in windows.

    ``shares`` gives the part of a window each source should fill (by default its part of
    all tokens); sources it does not name, and the null source, count as 0.001. Once a
    queue is empty the others go on. Each document ends with ``end_id``, so a null or
    empty text is one token. Rows that share a doc_id, or have none, are packed one by one. Returns one row per piece:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, and with ``with_ids``
    also ids (little-endian unsigned 32-bit). An empty table gives no pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = word_tokenizer(tokenizer)
        for batch in batches:
            ids = [x + end for x in coder.encode(batch["text"].tolist())]
            narrow = [np.frombuffer(x, "<u4") for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "tokens": [len(x) for x in narrow],
                                "narrow": [bool(len(x) and x.max() < 65536) for x in narrow],
                                "ids": [x.astype("<u2").tobytes() if x.max() < 65536 else x.tobytes() for x in narrow]})

    # Ids travel as text, as pandas would turn them into fractions where one is missing.
    encoded = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("source").cast("string").alias("source")).mapInPandas(
        encode, "doc_id string, source string, tokens long, narrow boolean, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))
    stored = materialise(encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids")

    # Queues: one after the other, each in an order shuffled by id.
    queued = stored.select("row", F.xxhash64("source", F.col("source").isNull()).alias("queue"), "source",
                           F.xxhash64(F.lit(seed), "doc_id").alias("luck"), "doc_id", "tokens")
    lined = running_total(queued, ["queue", "luck", "doc_id", "row"], "tokens", "before")
    queues = materialise(lined.groupBy("queue", "source").agg(F.min("before").alias("begin"), F.sum("tokens").alias("total")), "queues")
    if shares is None:
        share = F.col("total") / F.lit(queues.agg(F.sum("total")).first()[0] or 1)
    else:
        named = F.create_map(*[F.lit(x) for s, v in shares.items() for x in (s, float(v))]) if shares else F.lit(None)
        share = F.coalesce(named[F.col("source")] if shares else F.lit(None).cast("double"), F.lit(0.001))
    turn = F.floor((F.col("before") - F.col("begin")) / (F.col("share") * window))
    stream = lined.join(queues.select("queue", "begin", share.alias("share")), "queue").select("row", "tokens", turn.alias("turn"), "queue", "before")
    placed = running_total(stream, ["turn", "queue", "before"], "tokens", "place").select("row", "place")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for d in batch.itertuples():
                ids = (np.frombuffer(d.ids, "<u2").astype("<u4") if d.narrow else np.frombuffer(d.ids, "<u4")).tobytes()
                start = 0
                while start < d.tokens:
                    sequence, offset = divmod(d.place + start, window)
                    length = min(window - offset, d.tokens - start)
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((d.doc_id, start, length, zlib.crc32(piece), d.tokens, sequence, offset) + ((piece,) if with_ids else ()))
                    start += length
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    schema = PIECES + (", ids binary" if with_ids else "")
    pieces = stored.select("row", F.col("doc_id").cast("string").alias("doc_id"), "tokens", "narrow", "ids").join(placed, "row").drop("row")
    return pieces.mapInPandas(cut, schema.replace("doc_id long", "doc_id string")).withColumn("doc_id", F.col("doc_id").cast("long"))
