"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are grouped into blocks of similar ones, stored as small matrices with the largest
and smallest value per dimension. These bound the score of any vector in the block: per
dimension the query meets whichever extreme suits it best. A query visits blocks in order of
their summed bounds and stops as soon as the next bound lies below its k-th best score, so
the result is exact.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise, shuffle_partitions

BLOCK = 256          # vectors per block
GROUP = 64           # blocks per row: what one query batch meets at a time
BATCH = 256          # queries per batch


def quantise(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros, which leaves inner products unchanged."""
    width = max(map(len, vectors), default=0)
    return np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer a @ b.T; in floating point, which is faster, where no sum can be rounded."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width and float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _pack(rows: int, schema: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= rows:
                together = pd.concat(held)
                yield one(together[:rows])
                held = [together[rows:]]
        if sum(map(len, held)):
            yield one(pd.concat(held))

    def one(some: pd.DataFrame) -> pd.DataFrame:
        m = _matrix(some["v"])
        return pd.DataFrame({"ids": [some["id"].to_numpy("<i8").tobytes()], "width": [m.shape[1]], "data": [m.astype("<i8").tobytes()]})

    return pack, schema


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``vectors`` (id, v) for each of ``queries`` (id, v), v being arrays of long.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id. A vector with
    the query's own id is no candidate, and null vectors take no part. With fewer than ``k``
    candidates all are returned; without queries or vectors the result is empty.
    """
    schema = "ids binary, width int, data binary"
    partitions = shuffle_partitions(vectors)
    # Similar vectors share their strongest dimension and its sign: that makes blocks tight.
    strongest = F.array_max(F.transform("v", lambda x, i: F.struct(F.abs(x).alias("a"), i.alias("i"), F.signum(x.cast("double")).alias("s"))))
    ranged = (vectors.where("v is not null").select("id", "v", strongest.alias("t"))
              .select("id", "v", F.col("t.i").alias("i"), F.col("t.s").alias("s"), F.xxhash64("id").alias("h"))
              .repartitionByRange(partitions, "i", "s", "h").sortWithinPartitions("i", "s", "h").select("id", "v"))
    groups = materialise(ranged.mapInPandas(*_pack(BLOCK * GROUP, schema)).withColumn("g", F.monotonically_increasing_id()), "vector-groups")
    batches = queries.where("v is not null").select("id", "v").repartition(max(1, partitions // 4), "id").mapInPandas(*_pack(BATCH, schema))
    batches = materialise(batches.withColumnsRenamed({"ids": "q_ids", "width": "q_width", "data": "q_data"}), "query-batches")
    # A batch of queries has to meet every group of blocks. Only group numbers are paired here.
    meet = batches.crossJoin(groups.select("g")).join(groups, "g")

    def search(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for r in batch.itertuples():
                q_ids, ids = np.frombuffer(r.q_ids, "<i8"), np.frombuffer(r.ids, "<i8")
                yield _search(q_ids, np.frombuffer(r.q_data, "<i8").reshape(len(q_ids), r.q_width),
                              ids, np.frombuffer(r.data, "<i8").reshape(len(ids), r.width), k)

    found = meet.drop("g").mapInPandas(search, "query_id long, vec_id long, score long")
    # Every group sends at most k rows per query; Spark cuts them to k before and after the shuffle.
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` of one group of blocks for each query of a batch."""
    cuts = range(0, len(ids), BLOCK)
    high, low = (np.array([f(data[c:c + BLOCK], axis=0) for c in cuts]) for f in (np.max, np.min))
    above, below = np.maximum(q, 0), np.minimum(q, 0)
    bounds = _product(above, high) + _product(below, low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
    active = np.arange(len(q))
    for step in range(len(cuts)):
        # Queries that visit the same block next are scored together.
        nxt = order[active, step]
        going = []
        for b in np.unique(nxt):
            own = active[nxt == b]
            kth = np.array([best[i][0][k - 1] if len(best[i][0]) >= k else np.iinfo(np.int64).min for i in own])
            own = own[bounds[own, b] >= kth]
            if not len(own):
                continue
            block = slice(b * BLOCK, (b + 1) * BLOCK)
            for i, scores in zip(own, _product(q[own], data[block])):
                other = ids[block] != q_ids[i]
                s, v = np.concatenate([best[i][0], scores[other]]), np.concatenate([best[i][1], ids[block][other]])
                first = np.lexsort((v, -s))[:k]
                best[i] = s[first], v[first]
            going.append(own)
        active = np.concatenate(going) if going else active[:0]
        if not len(active):
            break
    return pd.DataFrame({"query_id": np.repeat(q_ids, [len(s) for s, _ in best]), "vec_id": np.concatenate([v for _, v in best]) if len(q) else [],
                         "score": np.concatenate([s for s, _ in best]) if len(q) else []}, dtype=np.int64)
