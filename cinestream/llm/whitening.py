"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed up over all partitions from centred values.  Its eigenvectors are first
found in single precision and then corrected by a few matrix products in double precision
(Ogita and Aishima's iteration), each of which doubles the number of right digits.  Where
eigenvalues lie too close together for that, the small problem within the cluster is solved anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

#: Entries are stored in steps of 1/64, moved up so that they are positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Components with a smaller share of the greatest variance are rounding noise.
LEAST_SHARE = 1e-10
MOST_ROUNDS = 12
#: Eigenvalues this close, by the greatest entry of the matrix, are told apart by a solve of their own.
CLUSTER = 1e-6


def stepped(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x) with ``x`` the steps of each entry as 64-bit integers in one binary.

    Rows with a NULL vector or a NULL or non-finite entry are left out; so are vectors without
    entries.
    """
    entry = F.col(column).cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [(np.floor(STEPS * np.asarray(c, dtype=np.float64)).astype("<i8") + SHIFT).tobytes() for c in batch["c"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "x": x})

    whole = vectors.filter(finite & (F.size(entry) > 0))
    return whole.select("vec_id", entry.alias("c")).mapInPandas(packed, "vec_id long, x binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i8").reshape(len(column), -1)


def sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors in ``fit`` and their exact sum per dimension."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, 0
        for batch in batches:
            n += len(batch)
            total = total + _matrix(batch["x"]).sum(axis=0)
        if n:
            yield pd.DataFrame({"at": np.arange(-1, len(total)), "total": [n, *total]})

    rows = fit.mapInPandas(added, "at int, total long").groupBy("at").agg(F.sum("total")).collect()
    found = dict(map(tuple, rows))
    return found.pop(-1, 0), np.array([found[i] for i in range(len(found))], dtype=np.int64)


def covariance(fit: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """The covariance of ``fit`` about ``mean``, after projection on ``axes`` if given.

    Every task adds up the products of its centred rows and sends one triangle.
    """
    size = len(mean) if axes is None else axes.shape[1]
    cells = np.triu_indices(size)

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch["x"]) - mean
            rows = rows if axes is None else rows @ axes
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(len(cells[0])), "total": total[cells]})

    found = fit.mapInPandas(multiplied, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros((size, size))
    at = found["cell"].to_numpy()
    result[cells[0][at], cells[1][at]] = found["total"].to_numpy() / n
    return np.triu(result) + np.triu(result, 1).T


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``matrix``, falling, and its eigenvectors to double precision."""
    scale = np.abs(matrix).max() or 1.0
    work = matrix / scale
    vectors = np.linalg.eigh(work.astype(np.float32))[1][:, ::-1].astype(np.float64)
    best = np.inf
    for _ in range(MOST_ROUNDS):
        skew = np.eye(len(work)) - vectors.T @ vectors
        inner = vectors.T @ work @ vectors
        values = np.diag(inner) / (1 - np.diag(skew))
        off = np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(work) * np.linalg.norm(skew)
        if off >= best:
            break
        best, found = off, (values, vectors)
        width = max(2 * off, CLUSTER)
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= width
        correction = np.where(near, skew / 2, (inner + values[None, :] * skew) / np.where(near, 1, gaps))
        vectors = _solved_clusters(work, vectors + vectors @ correction, values, width)
    values, vectors = found
    vectors = vectors + vectors @ (np.eye(len(work)) - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)


def _solved_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, width: float) -> np.ndarray:
    """``vectors`` with those of eigenvalues within ``width`` of the next turned among themselves.

    The shifted problem within a cluster has only its small differences left, so it can tell them.
    """
    order = np.argsort(-values, kind="stable")
    breaks = np.flatnonzero(-np.diff(values[order]) > width) + 1
    vectors = vectors.copy()
    for cluster in np.split(order, breaks):
        if len(cluster) > 1:
            basis = np.linalg.qr(vectors[:, cluster])[0]
            middle = values[cluster].mean()
            small = basis.T @ (matrix @ basis - middle * basis)
            vectors[:, cluster] = basis @ np.linalg.eigh((small + small.T) / 2)[1][:, ::-1]
    return vectors


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component with its whitened value; see ``whitened_embeddings``.

    The statistics come from the distinct vectors; vectors that repeat count once.  All vectors
    must have the same number of entries.  Components without variance are left out, so a table
    with fewer than two distinct vectors gives no rows.  ``deviation`` is NULL where it exceeds
    64 bits.
    """
    steps = stepped(vectors, column)
    fit = storage.materialize(steps.select("x").distinct(), "distinct_vectors")
    n, total = sums(fit)
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if n < 2:
        return vectors.sparkSession.createDataFrame([], empty)
    mean = total / n
    spread = covariance(fit, n, mean)
    values, axes = refined_eigenvectors(spread)
    kept = int((values[:components] > LEAST_SHARE * max(values[0], 0)).sum())
    if not kept:
        return vectors.sparkSession.createDataFrame([], empty)
    axes = axes[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(covariance(fit, n, mean, axes) - np.eye(kept)).max())

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["x"])
            # Whole numbers of any size where 64 bits might not hold the sum of squares.
            wide = (np.abs(x - mean) * n).max(initial=0) ** 2 * x.shape[1] >= 2.0**62
            squares = ((x.astype(object) * n - total if wide else x * n - total) ** 2).sum(axis=1)
            deviation = pd.array([s if s < 1 << 63 else None for s in squares.tolist()], dtype="Int64")
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "deviation": deviation, "values": list((x - mean) @ axes)})

    rows = steps.mapInPandas(projected, "vec_id long, deviation long, values array<double>")
    shares = F.array(*[F.lit(float(e / np.trace(spread))) for e in values[:kept]])
    return rows.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest components.

    ``explained`` is a component's share of the whole variance; ``identity_error`` is how far the
    covariance of the result is from the identity at most.
    """
    return whitened(read_table(spark, data_dir, "embeddings"))
