"""Whitening of embeddings along their strongest principal components.

The components are found without ever forming the covariance matrix V of all dimensions.
What Spark computes, in one pass over the vectors each time, is V Q = X'(XQ) / n for a
narrow block Q, with X centred before it is multiplied. Between two looks at the block, a
Chebyshev polynomial of V is applied to it: it stays small on the interval that holds the
unwanted part of the spectrum and grows steeply beyond, so the block turns towards the
strongest components. A QR step keeps its columns apart, and a Rayleigh-Ritz step reads
eigenvalues and eigenvectors from it. That repeats until the residuals |Vq - eq| certify them.

Vectors hold whole numbers (quantised embeddings), so that counts and sums are exact however
large a common offset is. Vectors that are null, hold a null or have another length than most
vectors take no part and get no row. Repeated vectors count each time. Rows with a null id are
kept. Directions without any variance are no components, so fewer than asked may come back.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise

BLOCK_VALUES = 1 << 18   # entries of a stored block of vectors, 2 MB


@dataclass
class Whitening:
    """What was fitted: count, exact sums, components as columns by falling eigenvalue, and two quality figures."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def strongest(apply: Callable[[np.ndarray], np.ndarray], size: int, trace: float, wanted: int,
              guard: int, degree: int = 8, tolerance: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their vectors of the symmetric matrix behind ``apply`` (Q -> VQ).

    ``guard`` extra columns are carried along: the filter damps everything below the last of
    them. ``trace`` tells the mean of the eigenvalues outside the block, and with it how far
    the unwanted interval reaches. If the residual hardly falls, because the spectrum goes on
    too evenly behind the block, the block is doubled, up to the whole space.
    """
    random, width, before_that = np.random.default_rng(0), min(size, wanted + guard), np.inf
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    while True:
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if width == size or residual <= tolerance * values[0]:
            return values[:wanted], block[:, :wanted]
        high, rest = values[-1], (trace - values.sum()) / (size - width)
        low = max(0.0, high - 2.2 * abs(high - rest) - 1e-3 * values[0])
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-9 * values[0])
        # Beyond a growth of 1e12 the strongest component would drown the others.
        steps = int(np.clip(np.log(1e12) / np.arccosh((values[0] - centre) / half), 1, degree)) if values[0] > high else 1
        before, now = block, (image - centre * block) / half
        for _ in range(steps - 1):
            before, now = now, 2 * (apply(now) - centre * now) / half - before
        now = now / np.linalg.norm(now, axis=0)
        if residual > before_that / 8:
            width, residual = min(size, 2 * width), np.inf
            now = np.hstack([now, random.standard_normal((size, width - now.shape[1]))])
        before_that = residual
        block = np.linalg.qr(now)[0]


def _store(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks: a row holds the ids and one matrix of whole numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_VALUES // size)
        for batch in batches:
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                x = part["v"].flatten().to_numpy().astype("<i8")
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["id"])
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.binary())], ["ids", "x"])

    return materialise(vectors.mapInArrow(pack, "ids array<long>, x binary"), "vector-blocks")


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, x in zip(batch["ids"], batch["x"]):
            yield ids.values, np.frombuffer(x.as_buffer(), "<i8").reshape(-1, size)


def _sum_rows(blocks: DataFrame, size: int, width: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the ``size`` x ``width`` matrix ``add`` makes of each; this is all the driver gets."""
    names = [f"c{j}" for j in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, size):
            total = add(x) if total is None else total + add(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int64()), *(pa.array(np.ascontiguousarray(c)) for c in total.T)], ["row", *names])

    rows = blocks.select("ids", "x").mapInArrow(partial, f"row long, {', '.join(f'{c} {kind}' for c in names)}")
    found = rows.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).collect()
    return np.array([r[1:] for r in sorted(found)], np.int64 if kind == "long" else float)


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """Fit ``vectors`` (id long, v array<long>) and project each on up to ``components`` components.

    Returns rows (id, deviation, whitened) and the fit, or None where no vector is left.
    ``whitened`` has unit variance in every component. ``deviation`` is the exact sum of
    (n * x - S)^2 over the dimensions, S being the sum of all vectors: n^2 times the squared
    distance from the mean.
    """
    spark, schema = vectors.sparkSession, "id long, deviation decimal(38,0), whitened array<double>"
    whole = vectors.select("id", "v").where("v is not null and size(v) > 0 and not exists(v, x -> x is null)")
    most = whole.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], schema), None
    size = most["size"]
    blocks = _store(whole.where(F.size("v") == size), size)

    first = _sum_rows(blocks, size, 2, lambda x: np.stack([x.sum(0), np.full(size, len(x))], 1), "long")
    n, sums = int(first[0, 1]), [int(s) for s in first[:, 0]]
    middle = np.array([s // n for s in sums], np.int64)
    remainder = np.array([(s % n) / n for s in sums])
    centred = lambda x: (x - middle) - remainder   # exact up to the last step
    trace = float(_sum_rows(blocks, size, 1, lambda x: (centred(x) ** 2).sum(0)[:, None], "double").sum()) / n

    def covariance(block: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)
        return _sum_rows(blocks, size, block.shape[1], add, "double") / n

    values, axes = np.zeros(0), np.zeros((size, 0))
    if trace > 0:
        values, axes = strongest(covariance, size, trace, min(components, size), guard=max(8, components // 2))
        real = values > 1e-12 * trace
        values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance(scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches, size):
            far = float(np.abs(centred(x)).max()) * n
            if far * far * size < 2.0 ** 62:
                deviation = pa.array(((n * (x - middle) - np.array([s % n for s in sums])) ** 2).sum(1)).cast(pa.decimal128(38, 0))
            else:   # beyond 64 bits
                deviation = pa.array([Decimal(sum((n * int(a) - s) ** 2 for a, s in zip(row, sums))) for row in x], pa.decimal128(38, 0))
            flat = (centred(x) @ scaled).ravel()
            white = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(values), pa.int32()), pa.array(flat, pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, deviation, white], ["id", "deviation", "whitened"])

    return blocks.mapInArrow(project, schema), Whitening(n, sums, axes, values, values / trace if trace else values, error)
