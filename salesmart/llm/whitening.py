"""Whitening of vectors: uncorrelated components of variance one, by falling variance.

One pass over the vectors finds their mean, a second the scatter of the centred vectors.
What remains is as small as the dimensions squared: a Cholesky factor with pivoting shows
the rank, and one-sided Jacobi rotations make its columns orthogonal. Their norms
are then the square roots of the scatter's eigenvalues, and the columns its eigenvectors.
Working on the factor instead of the scatter keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vectors import matrix


def complete(vector: Column) -> Column:
    """True for vectors with at least one component, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def sums_by_length(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Sums of ``measure`` over all vectors of each length: length, place, total.

    ``measure`` turns a matrix of vectors into an array. ``vectors`` has one column.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.iloc[:, 0]
            for length, part in column.groupby(column.map(len)):
                sums[length] = sums.get(length, 0.0) + np.ravel(measure(matrix(part)))
        for length, total in sums.items():
            yield pd.DataFrame({"length": length, "place": np.arange(len(total)), "total": total})

    return (vectors.mapInPandas(partial, "length int, place int, total double")
            .groupBy("length", "place").agg(F.sum("total").alias("total")))


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``; the largest remaining variance comes first.

    Has as many columns as the scatter has dimensions with a variance above rounding errors.
    """
    rest, columns = scatter.copy(), []
    least = np.finfo("f8").eps * len(scatter) * scatter.diagonal().max()
    while len(columns) < len(scatter) and rest.diagonal().max() > least:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15) -> np.ndarray:
    """The factor after Jacobi rotations of pairs of columns, until all are orthogonal.

    Each step rotates disjoint pairs at once; the steps of a sweep meet every pair.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    turned = half > 0
    while turned:
        turned = False
        for _ in range(2 * half - 1):
            i, j = order[:half], order[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skew = np.abs(ab) > tolerance * len(factor) * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                ratio = (bb - aa)[skew] / (2 * ab[skew])
                tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                a, b = a[:, skew], b[:, skew]
                columns[:, i[skew]], columns[:, j[skew]] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
    return columns[:, :factor.shape[1]]


@dataclass
class Whitening:
    """What whitening learns from vectors: their number, mean and components.

    ``components`` has a unit vector in each row and ``variances`` its variance, the largest
    first. Dimensions without variance of their own have no component.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, vector: Column) -> Column:
        """The vector's values on all components, each divided by the standard deviation.

        Null for vectors of another length and for those that are not ``complete``.
        """
        length, centre = len(self.sums), _centre(self.sums, self.count)
        turn = (self.components / np.sqrt(self.variances)[:, None]).T

        def project(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(centre(matrix(vectors)) @ turn)) if len(vectors) else vectors

        fits = complete(vector) & (F.size(vector) == length)
        origin = F.array_repeat(F.lit(0.0), length)
        value = F.pandas_udf(project, "array<double>")(F.when(fits, vector.cast("array<double>")).otherwise(origin))
        return F.when(fits, value)


def _centre(sums: np.ndarray, count: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean in two steps, so that whole numbers far from 0 lose no digits."""
    near = np.round(sums / max(count, 1))
    rest = (sums - near * count) / max(count, 1)
    return lambda vectors: (vectors - near) - rest


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number, sums and covariance of the ``complete`` vectors in a one-column table.

    If lengths differ, the most frequent one counts; of several, the longest. None without vectors.
    """
    vectors = vectors.toDF("_v").where(complete(F.col("_v"))).select(F.col("_v").cast("array<double>"))
    totals = sums_by_length(vectors, lambda x: np.append(len(x), x.sum(axis=0)))
    most = totals.where("place = 0").orderBy(F.desc("total"), F.desc("length")).first()
    if most is None:
        return None

    def collected(sums: DataFrame) -> np.ndarray:
        own = sums.where(F.col("length") == most["length"]).orderBy("place")
        return np.array([r["total"] for r in own.collect()])

    count, sums = int(most["total"]), collected(totals)[1:]
    centre = _centre(sums, count)
    same = vectors.where(F.size("_v") == len(sums))
    scatter = collected(sums_by_length(same, lambda x: centre(x).T @ centre(x)))
    return count, sums, scatter.reshape(len(sums), len(sums)) / count


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn a whitening from all ``complete`` vectors of a table, of their most frequent length.

    Other columns don't matter. None where no vector is complete. There are fewer than
    ``components`` where the vectors vary in fewer dimensions; a single vector has none.
    """
    found = covariance(rows.select(vector))
    if found is None:
        return None
    count, sums, variance = found
    columns = orthogonal_columns(triangular_factor(variance))
    norms = np.linalg.norm(columns, axis=0)
    first = np.argsort(-norms, kind="stable")[:components]
    return Whitening(count, sums, (columns[:, first] / norms[first]).T, norms[first] ** 2,
                     float(np.trace(variance)))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors, the only column, is from the identity at most."""
    found = covariance(whitened)
    return 0.0 if found is None else float(np.abs(found[2] - np.eye(len(found[1]))).max())
