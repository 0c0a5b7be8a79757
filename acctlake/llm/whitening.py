"""Whitening of embeddings by eigenvectors refined to double precision.

Whitened vectors have uncorrelated entries of variance one. They are the
projections on the eigenvectors of the covariance, scaled by their standard
deviations.

The covariance comes from two passes over the vectors: their sums, then the
products of what is left after subtracting a whole number near the mean. With
fixed-point vectors all these sums are whole numbers, so the result doesn't
depend on how Spark deals out the rows. Eigenvectors are first computed in
single precision and then corrected by the iteration of Ogita and Aishima, which
needs only matrix products, in the widest floating point that numpy has. The
iteration can't tell eigenvectors of nearly equal eigenvalues apart; a small
eigenproblem of their own settles each such cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.llm.common import read_table
from acctlake.llm.vectors import fixed_point, is_complete, matrix, usual_length

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
REFINEMENTS = 12
# Components with less than this share of the variance hold nothing but rounding errors.
LEAST_SHARE = 1e-14


def refine(a: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors of ``a``: the vectors, their eigenvalues, and the remaining error.

    The error bounds how far eigenvalues must lie apart for their vectors to be told apart.
    """
    gap = np.eye(len(a), dtype=a.dtype) - vectors.T @ vectors
    turned = vectors.T @ a @ vectors
    values = np.diag(turned) / (1 - np.diag(gap))
    error = 2 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(gap))
    apart = values[None, :] - values[:, None]
    clear = np.abs(apart) > error
    step = np.where(clear, (turned + values[None, :] * gap) / np.where(clear, apart, 1), gap / 2)
    return vectors + vectors @ step, values, float(error)


def settle_clusters(a: np.ndarray, vectors: np.ndarray, values: np.ndarray, error: float) -> np.ndarray:
    """Turn the vectors of eigenvalues less than ``error`` apart into eigenvectors, by a small problem per cluster."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > error) + 1
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            part = vectors[:, cluster]
            # Shifted by the eigenvalue they nearly share, what tells them apart keeps all its digits.
            shifted = part.T @ (a @ part - part * values[cluster].mean())
            scale = np.abs(shifted).max() or 1
            _, turn = np.linalg.eigh(((shifted + shifted.T) / (2 * scale)).astype(np.float64))
            vectors[:, cluster] = part @ turn.astype(a.dtype)
    return vectors


def straighten(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthogonal unit vectors made orthogonal, which nearly equal eigenvalues let rounding errors disturb."""
    return vectors + vectors @ (np.eye(vectors.shape[1], dtype=vectors.dtype) - vectors.T @ vectors) / 2


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision."""
    scale = np.abs(a).max(initial=0) or 1
    wide = a.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(wide.astype(np.float32))[1].astype(np.longdouble)
    best, least = vectors, np.inf
    for _ in range(REFINEMENTS):
        refined, values, error = refine(wide, vectors)
        if error >= least:  # as exact as the arithmetic allows
            break
        best, least = vectors, error
        vectors = straighten(settle_clusters(wide, refined, values, error))
    vectors = best
    values = ((wide @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64)


@dataclass
class Spread:
    """Count, mean and covariance (divisor ``count``) of a list of vectors.

    The mean is ``centre``, which is whole, plus ``rest``.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


def measure_spread(df: DataFrame, vector: str, length: int) -> Spread:
    """The spread of a column of vectors of ``length`` entries.

    Only sums leave the tasks: one row per entry, then one per pair of entries.
    They are exact for whole numbers as long as they stay below 2**53.
    """
    rows = df.select(F.col(vector).cast("array<double>").alias("vector"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(length), 0
        for batch in batches:
            total += matrix(batch.column(0), length).sum(axis=0)
            count += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(length + 1, dtype=np.int32)), pa.array(np.append(total, count))], ["i", "total"]
        )

    found = rows.mapInArrow(add_up, "i int, total double").groupBy("i").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(length + 1)
    sums[found["i"]] = found["total"]
    count, sums = int(sums[-1]), sums[:-1]
    centre = np.round(sums / max(count, 1))
    rest = (sums.astype(np.longdouble) - count * centre.astype(np.longdouble)) / max(count, 1)
    i, j = np.triu_indices(length)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = matrix(batch.column(0), length) - centre
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"]
        )

    pairs = rows.mapInArrow(multiply, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = pairs.toPandas()
    covariance = np.zeros((length, length), np.longdouble)
    covariance[found["i"], found["j"]] = covariance[found["j"], found["i"]] = found["total"] / max(count, 1)
    return Spread(count, sums, centre, rest, covariance - np.outer(rest, rest))


@dataclass
class Whitening:
    """What turns vectors into whitened ones: their spread, and its leading components."""

    spread: Spread
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of all variance that each component holds."""
        return self.values / max(float(np.trace(self.spread.covariance)), np.finfo(float).tiny)

    @property
    def projection(self) -> np.ndarray:
        """Eigenvectors over standard deviations; components without variance are not a number."""
        known = self.explained > LEAST_SHARE
        return np.where(known, self.vectors / np.sqrt(np.where(known, self.values, 1)), np.nan)


def fit_whitening(df: DataFrame, vector: str, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit a whitening of up to ``components`` components to a column of vectors of ``length`` whole numbers."""
    spread = measure_spread(df, vector, length)
    values, vectors = eigenvectors(spread.covariance)
    return Whitening(spread, values[:components], vectors[:, :components])


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` and ``deviation`` of every row of ``df``, whose vectors hold whole numbers.

    ``deviation`` is the exact squared distance from the mean, times the
    squared count. A component without variance is null.
    """
    spread, projection = model.spread, model.projection
    centre, rest = spread.centre, spread.rest.astype(np.float64)
    count, left = spread.count, [int(s) - spread.count * int(c) for s, c in zip(spread.sums, spread.centre)]
    squares = sum(x * x for x in left)
    wide = max(map(abs, left), default=0) > 1 << 31

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = matrix(batch.column(1), len(centre)) - centre
            whole = centred.astype(object if wide or np.abs(centred).max(initial=0) > 1 << 24 else np.int64)
            own, shared = (whole * whole).sum(axis=1), (whole * np.array(left, whole.dtype)).sum(axis=1)
            deviation = [count * (count * int(a) - 2 * int(b)) + squares for a, b in zip(own, shared)]
            white = (centred - rest) @ projection
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel(), from_pandas=True), projection.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists.cast(pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))],
                ["vec_id", "whitened", "deviation"],
            )

    rows = df.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def identity_error(white: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""
    known = np.flatnonzero(~np.isnan(model.projection[0])) if len(model.projection) else []
    if not len(known):
        return 0.0
    kept = white.select(F.slice("whitened", 1, len(known)).alias("whitened"))
    return float(np.abs(measure_spread(kept, "whitened", len(known)).covariance - np.eye(len(known))).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of every complete embedding of a folder, one row each.

    Entries become fixed-point numbers first. Null and incomplete vectors are
    left out, and so are those of another length than most. ``deviation`` is
    null where a long can't hold it.
    """
    rows = read_table(spark, folder, "embeddings").filter(is_complete("embedding"))
    length = usual_length(rows, "embedding")
    rows = rows.filter(F.size("embedding") == length).select("vec_id", fixed_point("embedding", SCALE, OFFSET).alias("x"))
    model = fit_whitening(rows, "x", length)
    white = whiten(rows, "x", model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).cast("int").alias("component"),
        F.lit(model.spread.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(identity_error(white, model)).alias("identity_error"),
    )
